SELECT run_id, thread_name, count(*) AS requests, avg(pause) AS avg_pause_ms,
       list_sort(list(pause))[(count(pause) + 1) // 2] AS median_pause_ms,
       max(pause) AS max_pause_ms, count(*) FILTER (pause > 10000) AS stalls,
       count(*) FILTER (pause < 0) AS overlaps_seen
FROM (
    SELECT run_id, thread_name,
           (epoch_us(ts) - lag(epoch_us(ts) + 1000 * elapsed_ms)
                OVER (PARTITION BY run_id, thread_name ORDER BY ts, sample_seq)) / 1000 AS pause
    FROM (SELECT DISTINCT * FROM request_samples)
    WHERE thread_name IS NOT NULL AND ts IS NOT NULL AND elapsed_ms >= 0
)
GROUP BY run_id, thread_name
