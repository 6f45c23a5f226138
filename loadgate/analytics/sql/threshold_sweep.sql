SELECT suite, limit_pct, count(*) AS comparisons,
       count(*) FILTER (deviation_pct < limit_pct) AS failing, count(DISTINCT run_id) AS runs,
       count(DISTINCT run_id) FILTER (deviation_pct < limit_pct) AS failing_runs
FROM (SELECT *, unnest([-5, -10, -15, -20, -30, -50]) AS limit_pct FROM ($_series_steps))
WHERE point_no > 1
GROUP BY suite, limit_pct
