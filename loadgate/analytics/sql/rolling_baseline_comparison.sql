SELECT suite, label, run_id, p90_ms, count(*) OVER recent::INTEGER AS baseline_points,
       median(p90_ms) OVER recent AS baseline_ms,
       (baseline_ms - p90_ms) / p90_ms * 100 AS deviation_pct,
       (baseline_ms - p90_ms) / p90_ms * 100 < -10 AS regressed
FROM ($_series_steps)
WINDOW recent AS (PARTITION BY suite, label ORDER BY point_no
                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
