SELECT bucket, count(*) OVER (PARTITION BY bucket) AS summaries, object_key AS current_key,
       run_id AS current_run_id, lead(object_key) OVER newest AS previous_key,
       lead(run_id) OVER newest AS previous_run_id
FROM store_objects
WHERE run_id IS NOT NULL AND starts_with(object_key, 'Performance_test/')
WINDOW newest AS (PARTITION BY bucket ORDER BY last_modified DESC, object_key)
QUALIFY row_number() OVER newest = 1
