SELECT suite, make_timestamp(epoch_us(ts))::DATE AS day, label, count(DISTINCT run_id) AS runs,
       count(*) AS samples, count(*) FILTER (NOT success) AS failed,
       count(*) FILTER (response_code IN ('500', '501', '502', '503')) AS errors_5xx,
       avg(elapsed_ms) AS avg_ms, max(elapsed_ms) AS max_ms
FROM request_samples LEFT JOIN test_runs USING (run_id)
WHERE ts IS NOT NULL
GROUP BY suite, day, label
