SELECT run_id, count(*) AS samples, count(*) FILTER (class = 1) AS counted_5xx,
       count(*) FILTER (class = 2) AS other_5xx, count(*) FILTER (class = 3) AS non_http,
       count(*) FILTER (class = 4) AS client_4xx, count(*) FILTER (class = 5) AS other_failed,
       counted_5xx <= 1 AND counted_5xx + other_5xx + non_http > 1 AS hidden_outage
FROM (
    SELECT run_id, CASE WHEN response_code IN ('500', '501', '502', '503') THEN 1
                        WHEN regexp_full_match(response_code, ' *5[0-9][0-9] *') THEN 2
                        WHEN starts_with(response_code, 'Non HTTP response code') THEN 3
                        WHEN regexp_full_match(response_code, ' *4[0-9][0-9] *') THEN 4
                        WHEN NOT success THEN 5 END AS class
    FROM request_samples
)
GROUP BY run_id
