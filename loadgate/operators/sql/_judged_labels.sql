-- Needs a relation `compared` with errors_5xx, p90_previous and p90_current.
SELECT * EXCLUDE (p90_previous, p90_current, deviation),
       round_even(p90_previous * 100, 0) / 100 AS p90_previous,
       round_even(p90_current * 100, 0) / 100 AS p90_current,
       round_even((p90_previous - p90_current) * 100, 0) / 100 + 0.0 AS p90_difference,
       round_even(deviation * 100, 0) / 100 + 0.0 AS deviation_pct,
       CASE WHEN errors_5xx = 0 AND deviation >= -10 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT *, nullif((p90_previous - p90_current) / p90_current * 100, 'NaN'::DOUBLE) AS deviation
    FROM compared
)
