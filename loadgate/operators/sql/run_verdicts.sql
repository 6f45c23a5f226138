SELECT *,
       CASE WHEN error_pct IS NULL OR (error_pct > 1 AND total_5xx > 1) THEN 'FAIL'
            ELSE 'PASS' END AS lenient_verdict,
       CASE WHEN error_pct <= 1 AND total_5xx <= 1 THEN 'PASS' ELSE 'FAIL' END AS strict_verdict
FROM (
    SELECT run_id, error_pct, coalesce(total_5xx, 0) AS total_5xx
    FROM ($_last_summary_rows) FULL JOIN ($_run_errors) USING (run_id)
)
