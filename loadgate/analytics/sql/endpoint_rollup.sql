WITH requests AS (
    SELECT *, string_split(split_part(split_part(url, '?', 1), '#', 1), '/') AS parts,
           lower(parts[3]) AS host,
           '/' || coalesce(array_to_string(
               [if(regexp_full_match(part, '[0-9]+'), '{id}', part) FOR part IN parts[4:]], '/'
           ), '') AS endpoint
    FROM request_samples
    WHERE lower(url) LIKE 'http://%' OR lower(url) LIKE 'https://%'
)
SELECT host, endpoint, count(DISTINCT run_id) AS runs, count(*) AS samples,
       count(*) FILTER (response_code IN ('500', '501', '502', '503')) AS errors_5xx,
       list_sort(list(elapsed_ms))[(90 * count(elapsed_ms) + 99) // 100] AS p90_ms
FROM requests
GROUP BY GROUPING SETS ((host, endpoint), (host))
