WITH lines AS (SELECT DISTINCT * FROM request_samples WHERE ts IS NOT NULL), gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts))
              OVER (PARTITION BY run_id ORDER BY ts, sample_seq) AS gap
    FROM lines
    WHERE response_code IN ('500', '501', '502', '503')
), bursts AS (
    SELECT run_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS errors,
           count(DISTINCT [label]) AS labels, first(label ORDER BY ts, sample_seq) AS first_label
    FROM (SELECT *, count(*) FILTER (gap > 5000000)
                    OVER (PARTITION BY run_id ORDER BY ts, sample_seq) AS burst FROM gaps)
    GROUP BY run_id, burst
)
SELECT *, (SELECT count(*) FROM lines
           WHERE lines.run_id = bursts.run_id AND ts BETWEEN burst_start AND burst_end) AS requests
FROM bursts
