SELECT * FROM ($_typed_summaries)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY row_pos DESC) = 1
