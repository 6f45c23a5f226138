SELECT suite, label, count(*) AS points, count(*) FILTER (deviation_pct < -10) AS regressions,
       count(*) FILTER ((deviation_pct < -10) <> (deviation_before < -10)) AS flips,
       flips / (points - 2) AS flip_rate, 100 * stddev_samp(p90_ms) / avg(p90_ms) AS variation_pct
FROM (
    SELECT *, lag(deviation_pct)
              OVER (PARTITION BY suite, label ORDER BY point_no) AS deviation_before
    FROM ($_series_steps)
)
GROUP BY suite, label
HAVING count(*) >= 4
