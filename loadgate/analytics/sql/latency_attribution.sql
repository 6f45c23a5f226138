WITH timed AS (
    SELECT run_id, label, sum(elapsed_ms::DOUBLE) / count(*) AS avg_ms,
           count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
    FROM request_samples
    WHERE elapsed_ms >= 0
    GROUP BY run_id, label
), pairs AS (
    SELECT run_id,
           lag(run_id) OVER (PARTITION BY suite ORDER BY started_at, run_id) AS previous_run_id
    FROM test_runs
    WHERE run_id IN (SELECT run_id FROM timed)
    QUALIFY previous_run_id IS NOT NULL
), in_either AS (
    SELECT pairs.*, label FROM pairs JOIN timed USING (run_id)
    UNION SELECT pairs.*, label FROM pairs JOIN timed ON timed.run_id = previous_run_id
)
SELECT in_either.*,
       coalesce(earlier.share, 0) AS share_previous, coalesce(later.share, 0) AS share_current,
       earlier.avg_ms AS avg_previous, later.avg_ms AS avg_current,
       coalesce(avg_current - avg_previous, 0) * (share_previous + share_current) / 2
           AS speed_effect_ms,
       coalesce((avg_previous + avg_current) / 2, avg_previous, avg_current)
           * (share_current - share_previous) AS mix_effect_ms
FROM in_either
LEFT JOIN timed earlier
    ON earlier.run_id = previous_run_id AND earlier.label IS NOT DISTINCT FROM in_either.label
LEFT JOIN timed later
    ON later.run_id = in_either.run_id AND later.label IS NOT DISTINCT FROM in_either.label
