SELECT wait_id, poll_no, polled_at,
       CASE WHEN bool_or(is_watched) THEN max(runners.status) FILTER (is_watched)
            ELSE 'offline' END AS status,
       count(*) FILTER (has_label AND runners.status = 'idle') > 0 AS any_idle
FROM ($read_runners) runners
JOIN (SELECT DISTINCT wait_id, poll_no, polled_at FROM runner_polls) USING (wait_id, poll_no)
GROUP BY wait_id, poll_no, polled_at
