SELECT run_id, label, count(*) AS samples,
       100 * count(*) FILTER (NOT success) / count(*) AS error_pct, avg(elapsed_ms) AS avg_ms,
       list_sort(list(elapsed_ms))[(90 * count(elapsed_ms) + 99) // 100] AS p90_ms,
       count(*) / planned_s AS throughput
FROM ($_steady_samples)
GROUP BY run_id, label, planned_s
