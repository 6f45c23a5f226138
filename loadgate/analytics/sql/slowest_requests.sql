WITH lines AS (SELECT DISTINCT * FROM request_samples WHERE elapsed_ms IS NOT NULL), medians AS (
    SELECT run_id, label, list_sort(list(elapsed_ms))[(count(*) + 1) // 2] AS label_median_ms
    FROM lines
    GROUP BY run_id, label
)
SELECT lines.run_id,
       row_number() OVER (PARTITION BY lines.run_id
                          ORDER BY elapsed_ms DESC, sample_seq)::INTEGER AS place,
       sample_seq, ts, lines.label, url, response_code, elapsed_ms, label_median_ms,
       CASE WHEN label_median_ms > 0 THEN elapsed_ms / label_median_ms END AS times_median
FROM lines
JOIN medians ON medians.run_id = lines.run_id AND medians.label IS NOT DISTINCT FROM lines.label
QUALIFY place <= 10
