SELECT run_id,
       make_timestamptz((floor(epoch_us(ts) / 1e7)::BIGINT - back) * 10000000) AS window_start,
       count(*) AS samples, count(*) FILTER (NOT success) AS failed,
       count(*) FILTER (response_code IN ('500', '501', '502', '503')) AS errors_5xx
FROM (SELECT *, unnest(range(6)) AS back FROM request_samples WHERE ts IS NOT NULL)
GROUP BY run_id, window_start
HAVING 100 * failed > samples AND errors_5xx > 1
