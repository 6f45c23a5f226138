SELECT run_id, label,
       row_number() OVER (PARTITION BY run_id, label ORDER BY count(*) DESC,
                          response_code NULLS LAST, response_message NULLS LAST)::INTEGER AS place,
       response_code, response_message, count(*) AS failures,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS share_pct
FROM request_samples
WHERE NOT success
GROUP BY run_id, label, response_code, response_message
QUALIFY place <= 5
