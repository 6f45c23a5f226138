WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, thread_name ORDER BY ts, sample_seq) AS step
    FROM (SELECT DISTINCT * FROM request_samples)
    WHERE thread_name IS NOT NULL AND label IS NOT NULL AND ts IS NOT NULL AND elapsed_ms >= 0
), openings AS (
    SELECT run_id, label AS opening_label FROM requests WHERE step = 1 GROUP BY run_id, label
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, label) = 1
), numbered AS (
    SELECT *, count(*) FILTER (step = 1 OR label = opening_label)
              OVER (PARTITION BY run_id, thread_name ORDER BY step) AS journey_no
    FROM requests JOIN openings USING (run_id)
)
SELECT run_id, thread_name, journey_no, opening_label, min(ts) AS started_at,
       count(*) AS requests, count(DISTINCT label) AS labels, sum(elapsed_ms)::BIGINT AS busy_ms,
       (max(epoch_us(ts) + elapsed_ms * 1000) - epoch_us(min(ts))) // 1000 AS duration_ms,
       count(*) FILTER (NOT success) AS failed,
       arg_min(label, step) FILTER (NOT success) AS first_failed_label
FROM numbered
GROUP BY run_id, thread_name, journey_no, opening_label
