SELECT run_id, make_timestamptz(slot * 10000000) AS window_start, samples, failed, p90_ms,
       active_users, bytes_received,
       100 * sum(failed) OVER recent / sum(samples) OVER recent AS trailing_error_pct,
       coalesce(slot - lag(slot) OVER (PARTITION BY run_id ORDER BY slot) - 1, 0) AS empty_before
FROM (
    SELECT run_id, floor(epoch_us(ts) / 1e7)::BIGINT AS slot, count(*) AS samples,
           count(*) FILTER (NOT success) AS failed,
           list_sort(list(elapsed_ms))[(90 * count(elapsed_ms) + 99) // 100] AS p90_ms,
           max(all_threads) AS active_users, coalesce(sum(bytes), 0)::BIGINT AS bytes_received
    FROM request_samples
    WHERE ts IS NOT NULL
    GROUP BY run_id, slot
)
WINDOW recent AS (PARTITION BY run_id ORDER BY slot RANGE BETWEEN 5 PRECEDING AND CURRENT ROW)
