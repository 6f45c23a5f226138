SELECT run_id, count(*) AS lines, sum(deliveries - 1)::BIGINT AS copies,
       count(*) FILTER (label IS NULL OR trim(label, ' ') = '') AS no_label,
       count(*) FILTER (response_code IS NULL) AS no_code,
       count(*) FILTER (ts IS NULL OR elapsed_ms IS NULL) AS no_timing,
       count(*) FILTER (elapsed_ms < 0 OR latency_ms > elapsed_ms
                        OR connect_ms > latency_ms) AS bad_timing,
       count(*) FILTER (success AND regexp_full_match(response_code, '[45][0-9][0-9]'))
           AS false_success,
       count(*) FILTER (latest_end - ended > 30000000) AS late_lines
FROM (
    SELECT *, epoch_us(ts) + 1000 * elapsed_ms AS ended,
           max(ended) OVER (PARTITION BY run_id ORDER BY sample_seq) AS latest_end
    FROM (SELECT *, count(*) AS deliveries FROM request_samples GROUP BY ALL)
)
GROUP BY run_id
