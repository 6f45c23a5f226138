WITH figures AS (
    SELECT run_id, grouping(label) = 1 AS is_total, label, min(sample_seq) AS first_seen,
           count(*) AS samples, count(*) FILTER (NOT success) AS error_count,
           list_sort(list(elapsed_ms::DOUBLE)) AS durations, count(elapsed_ms) AS n,
           (max(epoch_us(ts) + 1000 * elapsed_ms)
            - min(epoch_us(ts)) FILTER (elapsed_ms IS NOT NULL)) / 1e6 AS span,
           sum(bytes) AS received, sum(sent_bytes) AS sent
    FROM request_samples
    GROUP BY GROUPING SETS ((run_id, label), (run_id))
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY is_total, first_seen) - 1 AS row_pos,
       is_total, CASE WHEN is_total THEN 'Total' ELSE label END AS label, samples, error_count,
       100 * error_count / samples AS error_pct,
       list_avg(durations) AS avg_ms, durations[1] AS min_ms, durations[n] AS max_ms,
       durations[(90 * n + 99) // 100] AS p90_ms,
       durations[(95 * n + 99) // 100] AS p95_ms,
       durations[(99 * n + 99) // 100] AS p99_ms,
       CASE WHEN span > 0 THEN samples / span END AS throughput,
       CASE WHEN span > 0 THEN received / 1024 / span END AS received_kb_s,
       CASE WHEN span > 0 THEN sent / 1024 / span END AS sent_kb_s
FROM figures
