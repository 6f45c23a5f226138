SELECT live.run_id, live.label, previous_run_id, p90_ms AS baseline_ms, count(*) AS samples,
       count(*) FILTER (9 * elapsed_ms > 10 * p90_ms) AS breaches,
       10 * breaches > count(*) AS at_risk
FROM request_samples live
JOIN ($_paired_runs) pairs ON pairs.run_id = live.run_id
JOIN ($_first_summary_rows) earlier
    ON earlier.run_id = previous_run_id AND earlier.label IS NOT DISTINCT FROM live.label
WHERE elapsed_ms IS NOT NULL AND p90_ms IS NOT NULL
GROUP BY live.run_id, live.label, previous_run_id, p90_ms
