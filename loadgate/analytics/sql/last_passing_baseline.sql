WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY suite ORDER BY started_at, run_id) AS run_no
    FROM ($_judged_runs)
)
SELECT own.run_id, own.suite, own.passed, baseline.run_id AS baseline_run_id,
       own.run_no - baseline.run_no - 1 AS runs_skipped, baseline.p90_ms AS p90_baseline,
       own.p90_ms AS p90_current,
       nullif((baseline.p90_ms - own.p90_ms) / own.p90_ms * 100, 'NaN'::DOUBLE) AS deviation_pct
FROM judged own
ASOF LEFT JOIN (SELECT * FROM judged WHERE passed) baseline
    ON own.suite = baseline.suite AND own.run_no > baseline.run_no
