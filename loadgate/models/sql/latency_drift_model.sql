SELECT run_id, count(*) AS samples, count(DISTINCT [label]) AS labels,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_s,
       exp(sum(x * y) / sum(x * x) * span_s) AS growth_factor
FROM (
    SELECT *, offset_s - avg(offset_s) OVER own AS x,
           ln(elapsed_ms) - avg(ln(elapsed_ms)) OVER own AS y, ts > min(ts) OVER own AS is_later
    FROM (SELECT DISTINCT * FROM ($_steady_samples) WHERE success AND elapsed_ms > 0)
    WINDOW own AS (PARTITION BY run_id, label)
)
GROUP BY run_id
HAVING count(*) >= 30 AND bool_or(is_later)
