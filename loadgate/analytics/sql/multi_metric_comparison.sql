WITH figures AS (
    SELECT run_id, label, unnest(['avg_ms', 'p90_ms', 'p95_ms', 'p99_ms', 'max_ms']) AS metric,
           unnest([avg_ms, p90_ms, p95_ms, p99_ms, max_ms]) AS figure
    FROM ($_first_summary_rows)
)
SELECT pairs.run_id, later.label, later.metric, previous_run_id, earlier.figure AS previous_value,
       later.figure AS current_value,
       nullif((earlier.figure - later.figure) / later.figure * 100, 'NaN'::DOUBLE) AS deviation_pct,
       coalesce(deviation_pct >= -10, false) AS within_limit
FROM ($_paired_runs) pairs
JOIN figures later ON later.run_id = pairs.run_id
JOIN figures earlier ON earlier.run_id = previous_run_id AND earlier.metric = later.metric
                    AND earlier.label IS NOT DISTINCT FROM later.label
