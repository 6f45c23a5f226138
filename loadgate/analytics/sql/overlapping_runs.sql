WITH spans AS (
    SELECT run_id, target_host, epoch_us(started_at) AS began,
           began + 1000000::BIGINT * coalesce(duration_s, 150) AS ended
    FROM test_runs
), shared AS (
    SELECT one.run_id, other.run_id AS other_run_id, target_host,
           greatest(one.began, other.began) AS opens, least(one.ended, other.ended) AS closes
    FROM spans one JOIN spans other USING (target_host)
    WHERE one.run_id <> other.run_id AND opens < closes
)
SELECT run_id, other_run_id, target_host, make_timestamptz(opens) AS overlap_start,
       (closes - opens) / 1e6 AS overlap_s,
       count(elapsed_ms) FILTER (epoch_us(ts) >= opens AND epoch_us(ts) < closes) AS samples_inside,
       avg(elapsed_ms) FILTER (epoch_us(ts) >= opens AND epoch_us(ts) < closes) AS avg_inside_ms,
       avg(elapsed_ms) FILTER (epoch_us(ts) < opens OR epoch_us(ts) >= closes) AS avg_outside_ms
FROM shared LEFT JOIN request_samples USING (run_id)
GROUP BY run_id, other_run_id, target_host, opens, closes
