SELECT run_id, suite, started_at, overall.p90_ms,
       coalesce(errors.samples, 0) AS samples, coalesce(errors.total_5xx, 0) AS total_5xx,
       coalesce(overall.error_pct <= 1 AND coalesce(errors.total_5xx, 0) <= 1, false) AS passed
FROM test_runs
LEFT JOIN ($_last_summary_rows) overall USING (run_id)
LEFT JOIN ($_run_errors) errors USING (run_id)
