SELECT *, avg_ms / nullif(first_value(avg_ms)
                          OVER (PARTITION BY suite, label ORDER BY all_threads), 0) AS slowdown
FROM (
    SELECT suite, label, all_threads, count(*) AS samples,
           100 * count(*) FILTER (NOT success) / count(*) AS error_pct, avg(elapsed_ms) AS avg_ms,
           list_sort(list(elapsed_ms))[(90 * count(*) + 99) // 100] AS p90_ms
    FROM request_samples JOIN test_runs USING (run_id)
    WHERE all_threads >= 1 AND elapsed_ms >= 0
    GROUP BY suite, label, all_threads
)
