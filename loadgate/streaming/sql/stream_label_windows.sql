SELECT run_id, label,
       make_timestamptz(floor(epoch_us(ts) / 6e7)::BIGINT * 60000000) AS window_start,
       count(*) AS samples, count(*) FILTER (NOT success) AS failed,
       count(*) FILTER (response_code IN ('500', '501', '502', '503')) AS errors_5xx,
       avg(elapsed_ms) AS avg_ms, max(elapsed_ms) AS max_ms
FROM request_samples
WHERE ts IS NOT NULL
GROUP BY ALL
