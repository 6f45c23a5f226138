WITH sizes AS (
    SELECT run_id, label, exp(avg(ln(bytes::DOUBLE + 1))) AS size
    FROM request_samples
    WHERE success AND bytes >= 0
    GROUP BY run_id, label
), pairs AS (
    SELECT run_id,
           lag(run_id) OVER (PARTITION BY suite ORDER BY started_at, run_id) AS previous_run_id
    FROM test_runs
    WHERE run_id IN (SELECT run_id FROM sizes)
)
SELECT pairs.*, later.label, earlier.size - 1 AS bytes_previous, later.size - 1 AS bytes_current,
       later.size / earlier.size AS size_ratio,
       CASE WHEN size_ratio > 2 THEN 'GREW' WHEN size_ratio < 0.5 THEN 'SHRUNK' ELSE 'SIMILAR' END
           AS finding
FROM pairs
JOIN sizes later ON later.run_id = pairs.run_id
JOIN sizes earlier
    ON earlier.run_id = previous_run_id AND earlier.label IS NOT DISTINCT FROM later.label
