SELECT run_id, row_pos, label, samples, error_count,
       CASE WHEN isfinite(rate) THEN rate END AS error_pct,
       CASE WHEN isfinite(avg_ms) THEN avg_ms END AS avg_ms,
       CASE WHEN isfinite(min_ms) THEN min_ms END AS min_ms,
       CASE WHEN isfinite(max_ms) THEN max_ms END AS max_ms,
       CASE WHEN isfinite(p90_ms) THEN p90_ms END AS p90_ms,
       CASE WHEN isfinite(p95_ms) THEN p95_ms END AS p95_ms,
       CASE WHEN isfinite(p99_ms) THEN p99_ms END AS p99_ms,
       CASE WHEN isfinite(throughput) THEN throughput END AS throughput,
       CASE WHEN isfinite(received_kb_s) THEN received_kb_s END AS received_kb_s,
       CASE WHEN isfinite(sent_kb_s) THEN sent_kb_s END AS sent_kb_s
FROM (
    SELECT *, trim(replace(error_pct, '%', ''), ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(digits AS DOUBLE) END AS rate
    FROM run_summaries
)
