SELECT run_id, label,
       row_number() OVER (PARTITION BY run_id ORDER BY min(sample_seq)) - 1 AS row_index,
       min(sample_seq) AS first_seen,
       count(*) FILTER (response_code = '500') AS count_500,
       count(*) FILTER (response_code = '501') AS count_501,
       count(*) FILTER (response_code = '502') AS count_502,
       count(*) FILTER (response_code = '503') AS count_503,
       count(*) FILTER (response_code IN ('500', '501', '502', '503')) AS errors_5xx
FROM request_samples
GROUP BY run_id, label
