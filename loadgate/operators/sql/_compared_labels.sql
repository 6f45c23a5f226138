-- Needs a relation `pairs` with run_id and previous_run_id.
SELECT pairs.*, logged.label, logged.errors_5xx,
       earlier.p90_ms AS p90_previous, later.p90_ms AS p90_current
FROM pairs
JOIN ($server_error_matrix) logged ON logged.run_id = pairs.run_id
LEFT JOIN ($_typed_summaries) earlier
    ON earlier.run_id = pairs.previous_run_id AND earlier.label IS NOT DISTINCT FROM logged.label
LEFT JOIN ($_typed_summaries) later
    ON later.run_id = pairs.run_id AND later.label IS NOT DISTINCT FROM logged.label
WHERE NOT EXISTS (
    SELECT 1 FROM ($duplicate_summary_labels) repeated
    WHERE repeated.run_id IN (pairs.run_id, pairs.previous_run_id)
)
