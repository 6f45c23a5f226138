WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY suite ORDER BY started_at, run_id) AS run_no
    FROM ($_judged_runs)
)
SELECT failing.suite, arg_min(failing.run_id, failing.run_no) AS first_run_id,
       arg_max(failing.run_id, failing.run_no) AS last_run_id, count(*) AS failed_runs,
       recovery.run_id AS recovery_run_id,
       (epoch_us(recovery.started_at) - epoch_us(min(failing.started_at))) / 1e6 AS recovery_s
FROM (SELECT * FROM judged WHERE NOT passed) failing
ASOF LEFT JOIN (SELECT * FROM judged WHERE passed) recovery
    ON failing.suite = recovery.suite AND failing.run_no < recovery.run_no
GROUP BY failing.suite, recovery.run_id, recovery.started_at
