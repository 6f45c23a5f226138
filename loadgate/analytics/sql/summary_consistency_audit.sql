WITH marked AS (
    SELECT *, row_pos = max(row_pos) OVER run AS is_last,
           row_pos IS NOT DISTINCT FROM max(row_pos) FILTER (label = 'Total') OVER run AS is_total,
           CASE WHEN count(*) OVER run > 1 AND count(samples) OVER run = count(*) OVER run
                THEN sum(samples) OVER run - samples END AS other_samples,
           [min_ms, p90_ms, p95_ms, p99_ms, max_ms] AS latencies
    FROM ($_typed_summaries)
    WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, broken_rule, count(*) AS bad_rows, min(row_pos) AS first_pos
FROM (
    SELECT run_id, row_pos, unnest([
        CASE WHEN is_last AND NOT is_total THEN 'TOTAL_NOT_LAST' END,
        CASE WHEN error_pct IS NULL OR error_pct NOT BETWEEN 0 AND 100 THEN 'BAD_ERROR_PCT' END,
        CASE WHEN p90_ms IS NULL OR p90_ms < 0 THEN 'BAD_P90' END,
        CASE WHEN list_count(latencies) = 5 AND latencies <> list_sort(latencies)
             THEN 'LATENCY_ORDER' END,
        CASE WHEN error_count > samples THEN 'ERRORS_EXCEED_SAMPLES' END,
        CASE WHEN is_total AND samples <> other_samples THEN 'TOTAL_MISMATCH' END
    ]) AS broken_rule
    FROM marked
)
WHERE broken_rule IS NOT NULL
GROUP BY run_id, broken_rule
