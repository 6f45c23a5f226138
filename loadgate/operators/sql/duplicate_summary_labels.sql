SELECT run_id, label, count(*) AS copies, min(row_pos) AS first_pos, max(row_pos) AS last_pos,
       count(DISTINCT [p90_ms]) > 1 AS p90_conflict
FROM ($_typed_summaries)
GROUP BY run_id, label
HAVING count(*) > 1
