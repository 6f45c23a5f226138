SELECT bucket, folder, count(*) AS objects, sum(size_bytes)::BIGINT AS total_bytes,
       max(object_key) FILTER (place = 1) AS current_key, max(last_modified) AS current_modified,
       max(object_key) FILTER (place = 2) AS previous_key,
       bool_or(place <= 2 AND run_id IS NULL) AS picks_non_summary
FROM (
    SELECT *, row_number()
              OVER (PARTITION BY bucket, folder ORDER BY last_modified DESC, object_key) AS place
    FROM ($_filed_objects)
)
GROUP BY bucket, folder
