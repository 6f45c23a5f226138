SELECT run_id, count(*) AS samples, count(*) FILTER (NOT success) AS failed,
       100 * failed / samples AS error_pct, count(error_seq) AS total_5xx,
       CASE WHEN 100 * failed <= samples AND total_5xx <= 1 THEN 'PASS'
            ELSE 'FAIL' END AS run_verdict,
       list_sort(list(error_seq))[2] AS abort_seq
FROM (
    SELECT DISTINCT *,
           CASE WHEN response_code IN ('500', '501', '502', '503') THEN sample_seq END AS error_seq
    FROM request_samples
)
GROUP BY run_id
