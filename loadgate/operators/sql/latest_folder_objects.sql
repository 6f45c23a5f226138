SELECT bucket, object_key, latest_folder, last_modified, size_bytes,
       row_number() OVER (PARTITION BY bucket ORDER BY last_modified DESC, object_key) AS recency
FROM (
    SELECT *, first_value(folder)
              OVER (PARTITION BY bucket ORDER BY last_modified DESC, object_key) AS latest_folder
    FROM ($_filed_objects)
)
WHERE latest_folder = '/' OR starts_with(object_key, latest_folder)
