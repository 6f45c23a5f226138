SELECT wait_id, poll_no, polled_at, status,
       CASE status WHEN 'idle' THEN 'CONTINUE' WHEN 'busy' THEN 'WAIT'
                   WHEN 'offline' THEN 'OFFLINE' ELSE 'UNKNOWN' END AS action,
       count(*) FILTER (status = 'busy') OVER (PARTITION BY wait_id ORDER BY poll_no) AS busy_polls,
       20 * busy_polls AS slept_s
FROM ($_poll_statuses)
QUALIFY poll_no = coalesce(
    min(poll_no) FILTER (status IS DISTINCT FROM 'busy') OVER (PARTITION BY wait_id),
    max(poll_no) OVER (PARTITION BY wait_id)
)
