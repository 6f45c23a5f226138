WITH logged AS (
    SELECT run_id, label, count(*) AS log_samples,
           list_sort(list(elapsed_ms))[(90 * count(elapsed_ms) + 99) // 100] AS log_p90_ms
    FROM request_samples
    GROUP BY run_id, label
)
SELECT coalesce(logged.run_id, stated.run_id) AS run_id,
       coalesce(logged.label, stated.label) AS label, log_samples, samples AS summary_samples,
       log_p90_ms, p90_ms AS summary_p90_ms,
       CASE WHEN stated.run_id IS NULL THEN 'LOG_ONLY'
            WHEN logged.run_id IS NULL THEN 'SUMMARY_ONLY'
            WHEN samples IS NULL OR log_p90_ms IS NULL OR p90_ms IS NULL THEN 'INCOMPLETE'
            WHEN 10 * abs(samples - log_samples) > log_samples THEN 'COUNT_DIFFERS'
            WHEN 10 * abs(p90_ms - log_p90_ms) > log_p90_ms THEN 'P90_DIFFERS'
            ELSE 'MATCH' END AS finding
FROM logged
FULL JOIN ($_first_summary_rows) stated
    ON stated.run_id = logged.run_id AND stated.label IS NOT DISTINCT FROM logged.label
WHERE coalesce(logged.label, stated.label) IS DISTINCT FROM 'Total'
