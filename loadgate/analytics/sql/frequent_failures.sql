SELECT label, response_code, count(*) AS failures, sum(count(*)) OVER ()::BIGINT AS all_failures
FROM request_samples
WHERE NOT success
GROUP BY label, response_code
QUALIFY 500 * failures >= all_failures
