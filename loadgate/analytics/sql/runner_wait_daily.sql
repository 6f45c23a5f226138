WITH waits AS (
    SELECT make_timestamp(epoch_us(min(polled_at)))::DATE AS day, max(decision) AS decided_at,
           bool_or(poll_no = decision AND status = 'idle') IS TRUE AS went_on,
           20 * count(*) FILTER (decision IS NULL OR poll_no < decision) AS cost,
           20 * count(*) FILTER ((decision IS NULL OR poll_no < decision) AND any_idle) AS avoidable
    FROM (SELECT *, min(poll_no) FILTER (status IS DISTINCT FROM 'busy')
                    OVER (PARTITION BY wait_id) AS decision FROM ($_poll_statuses))
    GROUP BY wait_id
)
SELECT day, count(*) AS waits, count(*) FILTER (went_on) AS continued,
       count(decided_at) FILTER (NOT went_on) AS stopped,
       count(*) FILTER (decided_at IS NULL) AS undecided, sum(cost)::BIGINT AS slept_s,
       list_sort(list(cost))[(90 * count(*) + 99) // 100] AS p90_slept_s,
       sum(avoidable)::BIGINT AS avoidable_s
FROM waits
GROUP BY day
