SELECT *, CASE WHEN suite IS NULL THEN 'NO_RECORD' WHEN samples = 0 THEN 'NO_LOG'
               WHEN listings = 0 THEN 'NO_LISTING' WHEN summary_rows = 0 THEN 'NO_SUMMARY'
               WHEN objects = 0 THEN 'NOT_PUBLISHED' END AS first_gap
FROM (
    SELECT id AS run_id, (SELECT suite FROM test_runs WHERE run_id = id) AS suite,
           (SELECT count(*) FROM request_samples WHERE run_id = id) AS samples,
           (SELECT count(*) FROM artifact_listings
            WHERE run_id = id AND http_status = 200) AS listings,
           (SELECT count(*) FROM run_summaries WHERE run_id = id) AS summary_rows,
           (SELECT count(*) FROM store_objects WHERE run_id = id) AS objects
    FROM (SELECT run_id AS id FROM test_runs UNION SELECT run_id FROM request_samples
          UNION SELECT run_id FROM artifact_listings UNION SELECT run_id FROM run_summaries
          UNION SELECT run_id FROM store_objects)
    WHERE id IS NOT NULL
)
