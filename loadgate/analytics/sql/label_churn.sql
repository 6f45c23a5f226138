WITH logged AS (
    SELECT run_id, label, count(*) AS samples,
           translate(trim(label, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM request_samples
    GROUP BY run_id, label
), pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY suite ORDER BY started_at, run_id) AS previous
    FROM test_runs
    WHERE run_id IN (SELECT run_id FROM logged)
    QUALIFY previous IS NOT NULL
), sides AS (
    SELECT *, 'ADDED' AS change_kind, run_id AS has_it, previous AS lacks_it FROM pairs
    UNION ALL SELECT *, 'REMOVED', previous, run_id FROM pairs
)
SELECT sides.run_id, label, previous AS previous_run_id, change_kind, samples,
       EXISTS (SELECT 1 FROM logged other
               WHERE other.run_id = lacks_it AND other.plain = own.plain) AS has_lookalike
FROM sides JOIN logged own ON own.run_id = has_it
WHERE NOT EXISTS (SELECT 1 FROM logged other
                  WHERE other.run_id = lacks_it AND other.label IS NOT DISTINCT FROM own.label)
