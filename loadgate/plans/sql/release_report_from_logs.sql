SELECT suite, judged.run_id, previous_run_id, row_index, judged.label, judged.errors_5xx,
       p90_previous, p90_current, p90_difference, deviation_pct, status,
       CASE WHEN deviation_pct < -10 THEN 'RED' WHEN deviation_pct < 0 THEN 'AMBER'
            WHEN deviation_pct >= 0 THEN 'GREEN' END AS band,
       CASE band WHEN 'RED' THEN 'FF0000' WHEN 'AMBER' THEN 'FFBF00'
                 WHEN 'GREEN' THEN '00FF00' END AS fill,
       CASE WHEN sum(judged.errors_5xx) OVER (PARTITION BY suite) <= 1 AND error_pct <= 1
            THEN 'PASS' ELSE 'FAIL' END AS run_verdict,
       CASE run_verdict WHEN 'PASS' THEN '00FF00' ELSE 'FF0000' END AS verdict_fill
FROM ($release_gate_from_logs) judged
JOIN ($server_error_matrix) logged
    ON logged.run_id = judged.run_id AND logged.label IS NOT DISTINCT FROM judged.label
JOIN ($aggregate_report) overall ON overall.run_id = judged.run_id AND overall.is_total
