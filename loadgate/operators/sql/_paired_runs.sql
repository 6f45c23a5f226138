SELECT *, lag(run_id) OVER (PARTITION BY suite ORDER BY started_at, run_id) AS previous_run_id
FROM test_runs
