WITH intervals AS (
    SELECT run_id, label, n, 1.645::DOUBLE * sqrt(n * 0.09::DOUBLE) AS margin,
           durations[greatest(floor(n * 0.9::DOUBLE - margin), 0)::BIGINT] AS low,
           durations[(90 * n + 99) // 100] AS estimate,
           durations[ceil(n * 0.9::DOUBLE + margin)::BIGINT] AS high
    FROM (
        SELECT run_id, label, count(*) AS n, list_sort(list(elapsed_ms)) AS durations
        FROM (SELECT DISTINCT * FROM request_samples WHERE elapsed_ms >= 0)
        GROUP BY run_id, label
    )
)
SELECT suite, newest.run_id, previous_run_id, later.label, earlier.n AS n_previous,
       later.n AS n_current,
       nullif((earlier.estimate - later.estimate) / later.estimate * 100, 'NaN'::DOUBLE)
           AS deviation_pct,
       nullif((earlier.low - later.high) / later.high * 100, 'NaN'::DOUBLE) AS worst_case_pct,
       nullif((earlier.high - later.low) / later.low * 100, 'NaN'::DOUBLE) AS best_case_pct,
       CASE WHEN best_case_pct < -10 THEN 'REGRESSED' WHEN worst_case_pct >= -10 THEN 'WITHIN_LIMIT'
            ELSE 'INCONCLUSIVE' END AS finding
FROM (
    SELECT * FROM ($_paired_runs)
    QUALIFY row_number() OVER (PARTITION BY suite ORDER BY started_at DESC, run_id DESC) = 1
) newest
JOIN intervals later ON later.run_id = newest.run_id
JOIN intervals earlier
    ON earlier.run_id = previous_run_id AND earlier.label IS NOT DISTINCT FROM later.label
