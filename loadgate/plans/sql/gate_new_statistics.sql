WITH entries AS ($flatten_statistics), documents AS (
    SELECT doc_id, run_id, previous_run_id, error_pct
    FROM entries LEFT JOIN ($_paired_runs) USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY row_pos DESC) = 1
), compared AS (
    SELECT documents.doc_id, errors_5xx, earlier.p90_ms AS p90_previous, later.p90_ms AS p90_current
    FROM documents
    JOIN ($server_error_matrix) logged ON logged.run_id = documents.run_id
    LEFT JOIN ($_first_summary_rows) earlier
        ON earlier.run_id = previous_run_id AND earlier.label IS NOT DISTINCT FROM logged.label
    LEFT JOIN entries later ON later.doc_id = documents.doc_id AND later.label = logged.label
)
SELECT doc_id, run_id, previous_run_id, count(status) AS labels,
       count(*) FILTER (status = 'FAIL') AS failed_labels,
       coalesce(sum(errors_5xx), 0)::BIGINT AS total_5xx, error_pct,
       CASE WHEN error_pct <= 1 AND total_5xx <= 1 THEN 'PASS' ELSE 'FAIL' END AS run_verdict
FROM documents LEFT JOIN ($_judged_labels) USING (doc_id)
GROUP BY doc_id, run_id, previous_run_id, error_pct
