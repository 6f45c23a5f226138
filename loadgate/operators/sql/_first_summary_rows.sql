SELECT * FROM ($_typed_summaries)
QUALIFY row_number() OVER (PARTITION BY run_id, label ORDER BY row_pos) = 1
