WITH pairs AS (
    SELECT bucket, run_id, lead(run_id) OVER newest AS previous_run_id
    FROM store_objects
    WHERE run_id IS NOT NULL AND starts_with(object_key, 'Performance_test/')
    WINDOW newest AS (PARTITION BY bucket ORDER BY last_modified DESC, object_key)
    QUALIFY row_number() OVER newest = 1
), compared AS ($_compared_labels)
$_judged_labels
