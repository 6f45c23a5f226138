SELECT *, CASE WHEN peak_users IS NULL THEN 'NO_DATA'
               WHEN actual_duration_s < 9 * planned_duration_s::BIGINT / 10 THEN 'CUT_SHORT'
               WHEN peak_users < planned_users THEN 'TOO_FEW_USERS' ELSE 'OK' END AS finding
FROM (
    SELECT run_id, coalesce(users, 10) AS planned_users, coalesce(rampup_s, 10) AS planned_rampup_s,
           coalesce(duration_s, 150) AS planned_duration_s,
           count(DISTINCT thread_name) AS threads_seen, max(all_threads) AS peak_users,
           min(epoch_us(ts) - epoch_us(started_at))
               FILTER (all_threads >= coalesce(users, 10)) / 1e6 AS actual_rampup_s,
           max(epoch_us(ts) - epoch_us(started_at)) / 1e6 AS actual_duration_s
    FROM test_runs LEFT JOIN (SELECT * FROM request_samples WHERE ts IS NOT NULL) USING (run_id)
    GROUP BY run_id, users, rampup_s, duration_s
)
