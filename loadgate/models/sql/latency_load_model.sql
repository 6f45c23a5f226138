SELECT suite, label, count(*) AS samples, max(all_threads) AS max_users,
       regr_intercept(elapsed_ms, all_threads) AS intercept_ms,
       regr_slope(elapsed_ms, all_threads) AS ms_per_user,
       CASE WHEN count(DISTINCT elapsed_ms) > 1
            THEN corr(elapsed_ms, all_threads) ** 2 END AS r_squared,
       intercept_ms + ms_per_user * 2 * max_users AS doubled_load_ms
FROM (SELECT DISTINCT * FROM request_samples) JOIN test_runs USING (run_id)
WHERE success AND elapsed_ms >= 0 AND all_threads >= 1
GROUP BY suite, label
HAVING count(*) >= 30 AND count(DISTINCT all_threads) > 1
