WITH observations AS (
    SELECT runner_id, polled_at, status
    FROM ($read_runners)
    JOIN (SELECT DISTINCT wait_id, poll_no, polled_at FROM runner_polls) USING (wait_id, poll_no)
    WHERE runner_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY runner_id, polled_at ORDER BY wait_id, poll_no, pos) = 1
)
SELECT runner_id, min(polled_at) AS valid_from,
       lead(min(polled_at)) OVER (PARTITION BY runner_id ORDER BY min(polled_at)) AS valid_to,
       max(polled_at) AS last_seen, status, count(*) AS observations
FROM (
    SELECT *, row_number() OVER (PARTITION BY runner_id ORDER BY polled_at)
              - row_number() OVER (PARTITION BY runner_id, status ORDER BY polled_at) AS stretch
    FROM observations
)
GROUP BY runner_id, status, stretch
