SELECT doc_id, run_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY label = 'Total', first_at) - 1 AS row_pos,
       label = 'Total' AS is_total, label,
       CASE WHEN numbers[1] = floor(numbers[1]) THEN TRY_CAST(numbers[1] AS BIGINT) END AS samples,
       CASE WHEN numbers[2] = floor(numbers[2])
            THEN TRY_CAST(numbers[2] AS BIGINT) END AS error_count,
       numbers[3] AS error_pct, numbers[4] AS avg_ms, numbers[5] AS min_ms, numbers[6] AS max_ms,
       numbers[7] AS p90_ms, numbers[8] AS p95_ms, numbers[9] AS p99_ms, numbers[10] AS throughput,
       numbers[11] AS received_kb_s, numbers[12] AS sent_kb_s
FROM ($_statistics_numbers)
QUALIFY bool_and(is_object) OVER (PARTITION BY doc_id)
