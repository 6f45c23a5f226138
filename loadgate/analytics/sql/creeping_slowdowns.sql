SELECT suite, label, arg_min(run_id, point_no) AS first_run_id,
       arg_max(run_id, point_no) AS last_run_id, count(*) AS points,
       arg_min(p90_ms, point_no) AS first_p90_ms, arg_max(p90_ms, point_no) AS last_p90_ms,
       (first_p90_ms - last_p90_ms) / last_p90_ms * 100 AS total_deviation_pct,
       total_deviation_pct < -10
           AND min(deviation_pct) FILTER (p90_ms > previous_ms) >= -10 AS missed_by_gate
FROM (
    SELECT *, count(*) FILTER (p90_ms <= previous_ms)
              OVER (PARTITION BY suite, label ORDER BY point_no) AS streak
    FROM ($_series_steps)
)
GROUP BY suite, label, streak
HAVING count(*) >= 3
