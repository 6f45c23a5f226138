SELECT run_id, count(*) AS samples,
       count(*) FILTER (response_code IN ('500', '501', '502', '503')) AS total_5xx
FROM request_samples
GROUP BY run_id
