WITH phases AS (
    SELECT run_id, label, connect_ms, latency_ms - connect_ms AS server_ms,
           elapsed_ms - latency_ms AS download_ms,
           10 * count(*) OVER (PARTITION BY run_id, label ORDER BY elapsed_ms)
               >= 9 * count(*) OVER (PARTITION BY run_id, label) AS in_tail
    FROM request_samples
    WHERE 0 <= connect_ms AND connect_ms <= latency_ms AND latency_ms <= elapsed_ms
)
SELECT * EXCLUDE (tail),
       ['connect', 'server', 'download'][list_position(tail, list_max(tail))] AS tail_phase
FROM (
    SELECT run_id, label, count(*) AS samples, avg(connect_ms) AS avg_connect_ms,
           avg(server_ms) AS avg_server_ms, avg(download_ms) AS avg_download_ms,
           [sum(connect_ms) FILTER (in_tail), sum(server_ms) FILTER (in_tail),
            sum(download_ms) FILTER (in_tail)] AS tail
    FROM phases
    GROUP BY run_id, label
)
