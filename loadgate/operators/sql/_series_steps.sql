SELECT *, row_number() OVER series AS point_no, lag(p90_ms) OVER series AS previous_ms,
       (lag(p90_ms) OVER series - p90_ms) / p90_ms * 100 AS deviation_pct
FROM (
    SELECT suite, label, run_id, started_at, release_tag, target_host, p90_ms
    FROM run_summaries JOIN test_runs USING (run_id)
    WHERE isfinite(p90_ms) AND p90_ms > 0 AND label <> 'Total'
    QUALIFY row_number() OVER (PARTITION BY run_id, label ORDER BY row_pos) = 1
)
WINDOW series AS (PARTITION BY suite, label ORDER BY started_at, run_id)
