SELECT *, 100 * samples / sum(samples) OVER (PARTITION BY run_id, label) AS share_pct,
       100 * sum(samples) OVER (PARTITION BY run_id, label ORDER BY bin_start_ms)
           / sum(samples) OVER (PARTITION BY run_id, label) AS cumulative_pct
FROM (
    SELECT run_id, label, elapsed_ms // 100 * 100 AS bin_start_ms, count(*) AS samples
    FROM request_samples
    WHERE elapsed_ms >= 0
    GROUP BY ALL
)
