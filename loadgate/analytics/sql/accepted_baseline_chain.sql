WITH RECURSIVE points AS MATERIALIZED ($_series_steps), walk AS (
    SELECT suite, label, run_id, p90_ms, NULL::BIGINT AS baseline_run_id,
           NULL::DOUBLE AS baseline_ms, NULL::DOUBLE AS deviation_pct, true AS accepted, point_no
    FROM points
    WHERE point_no = 1
    UNION ALL
    SELECT suite, label, points.run_id, points.p90_ms,
           if(walk.accepted, walk.run_id, walk.baseline_run_id),
           if(walk.accepted, walk.p90_ms, walk.baseline_ms) AS held,
           (held - points.p90_ms) / points.p90_ms * 100 AS deviation, deviation >= -10,
           points.point_no
    FROM walk JOIN points USING (suite, label)
    WHERE points.point_no = walk.point_no + 1
)
SELECT * EXCLUDE (point_no) FROM walk
