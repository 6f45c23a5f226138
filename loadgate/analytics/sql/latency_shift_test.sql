WITH lines AS (SELECT DISTINCT * FROM request_samples WHERE elapsed_ms >= 0), pooled AS (
    SELECT pairs.run_id, previous_run_id, label, elapsed_ms,
           lines.run_id = pairs.run_id AS is_current
    FROM (SELECT *, unnest([run_id, previous_run_id]) AS member FROM ($_paired_runs)) pairs
    JOIN lines ON lines.run_id = member
), ranked AS (
    SELECT *, count(*) FILTER (NOT is_current) OVER pool AS n_previous,
           count(*) FILTER (is_current) OVER pool AS n_current,
           count(*) FILTER (NOT is_current) OVER rising AS previous_so_far,
           count(*) FILTER (is_current) OVER rising AS current_so_far,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM pooled
    WINDOW pool AS (PARTITION BY run_id, label), rising AS (pool ORDER BY elapsed_ms)
)
SELECT run_id, label, previous_run_id, n_previous, n_current,
       max(abs(previous_so_far / n_previous - current_so_far / n_current)) AS ks_distance,
       (sum(mid_rank) FILTER (is_current) - n_current * (n_current + 1) / 2)
           / (n_previous * n_current) AS prob_slower,
       ks_distance > 1.358 * sqrt(1 / n_previous + 1 / n_current) AS shifted
FROM ranked
WHERE n_previous >= 20 AND n_current >= 20
GROUP BY run_id, label, previous_run_id, n_previous, n_current
