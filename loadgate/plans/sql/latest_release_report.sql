WITH summaries AS (
    SELECT * REPLACE (first_value(folder)
                      OVER (PARTITION BY bucket ORDER BY last_modified DESC, object_key) AS folder)
    FROM ($_filed_objects)
    WHERE run_id IS NOT NULL
), pairs AS (
    SELECT bucket, folder, run_id, lead(run_id) OVER newest AS previous_run_id
    FROM summaries
    WHERE folder = '/' OR starts_with(object_key, folder)
    WINDOW newest AS (PARTITION BY bucket ORDER BY last_modified DESC, object_key)
    QUALIFY row_number() OVER newest = 1
), compared AS ($_compared_labels), judged AS ($_judged_labels)
SELECT bucket, folder, judged.run_id, previous_run_id, row_index, judged.label, judged.errors_5xx,
       p90_previous, p90_current, p90_difference, deviation_pct, status,
       CASE WHEN deviation_pct < -10 THEN 'RED' WHEN deviation_pct < 0 THEN 'AMBER'
            WHEN deviation_pct >= 0 THEN 'GREEN' END AS band,
       CASE band WHEN 'RED' THEN 'FF0000' WHEN 'AMBER' THEN 'FFBF00'
                 WHEN 'GREEN' THEN '00FF00' END AS fill,
       CASE WHEN sum(judged.errors_5xx) OVER (PARTITION BY bucket) <= 1 AND error_pct <= 1
            THEN 'PASS' ELSE 'FAIL' END AS run_verdict,
       CASE run_verdict WHEN 'PASS' THEN '00FF00' ELSE 'FF0000' END AS verdict_fill
FROM judged
JOIN ($server_error_matrix) logged
    ON logged.run_id = judged.run_id AND logged.label IS NOT DISTINCT FROM judged.label
LEFT JOIN ($_last_summary_rows) overall ON overall.run_id = judged.run_id
