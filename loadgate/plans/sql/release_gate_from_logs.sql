WITH profiles AS (
    SELECT run_id, label, count(*) FILTER (response_code IN ('500', '501', '502', '503')) AS errors,
           list_sort(list(elapsed_ms))[(90 * count(elapsed_ms) + 99) // 100]::DOUBLE AS p90
    FROM request_samples
    GROUP BY run_id, label
), newest AS (
    SELECT * FROM ($_paired_runs)
    QUALIFY row_number() OVER (PARTITION BY suite ORDER BY started_at DESC, run_id DESC) = 1
), compared AS (
    SELECT suite, newest.run_id, previous_run_id, later.label, later.errors AS errors_5xx,
           earlier.p90 AS p90_previous, later.p90 AS p90_current
    FROM newest
    JOIN profiles later ON later.run_id = newest.run_id
    LEFT JOIN profiles earlier
        ON earlier.run_id = previous_run_id AND earlier.label IS NOT DISTINCT FROM later.label
)
$_judged_labels
