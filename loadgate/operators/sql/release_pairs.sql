SELECT bucket, object_key, folder, run_id, row_number() OVER newest AS recency,
       lead(object_key) OVER newest AS previous_key, lead(run_id) OVER newest AS previous_run_id,
       (epoch_us(last_modified) - epoch_us(lead(last_modified) OVER newest)) // 1000000 AS gap_s
FROM ($_filed_objects)
WHERE run_id IS NOT NULL
WINDOW newest AS (PARTITION BY bucket, folder ORDER BY last_modified DESC, object_key)
