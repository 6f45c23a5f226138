WITH flights AS (
    SELECT DISTINCT run_id, sample_seq, elapsed_ms, epoch_us(ts) AS began,
           epoch_us(ts) + 1000 * elapsed_ms AS ended
    FROM request_samples
    WHERE ts IS NOT NULL AND elapsed_ms > 0
), levels AS (
    SELECT run_id, instant, sum(sum(step)) OVER timeline AS level,
           lead(instant) OVER timeline - instant AS lasts
    FROM (SELECT run_id, began AS instant, 1 AS step FROM flights
          UNION ALL SELECT run_id, ended, -1 FROM flights)
    GROUP BY run_id, instant
    WINDOW timeline AS (PARTITION BY run_id ORDER BY instant)
), peaks AS (
    SELECT run_id, max(level)::BIGINT AS peak,
           make_timestamptz(first(instant ORDER BY level DESC, instant)) AS peak_at,
           sum(lasts) FILTER (level > 0) / 1000 AS busy_ms
    FROM levels
    GROUP BY run_id
)
SELECT run_id, count(*) AS requests, peak, peak_at, busy_ms,
       sum(elapsed_ms) / ((max(ended) - min(began)) / 1000) AS mean_in_flight
FROM flights JOIN peaks USING (run_id)
GROUP BY run_id, peak, peak_at, busy_ms
