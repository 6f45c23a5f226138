SELECT * EXCLUDE (moves)
       REPLACE (row_number() OVER (PARTITION BY run_id ORDER BY moves, row_pos) - 1 AS row_pos,
                nullif(label, '') AS label)
FROM (
    SELECT *, row_pos IS NOT DISTINCT FROM
              min(row_pos) FILTER (label = 'Total') OVER (PARTITION BY run_id) AS moves
    FROM ($_typed_summaries)
)
