WITH shapes AS (
    SELECT doc_id, bool_and(is_object) AS is_valid, count(*) AS entries,
           count(*) FILTER (written > 1) AS repeated_keys, bool_or(label = 'Total') AS has_total,
           count(*) FILTER (list_count(numbers) < 12) AS incomplete_entries
    FROM ($_statistics_numbers)
    GROUP BY doc_id
)
SELECT docs.doc_id, run_id,
       CASE WHEN body IS NULL THEN 'MISSING'
            WHEN NOT json_valid(body) THEN 'NOT_JSON'
            WHEN json_type(body) <> 'OBJECT' THEN 'NOT_OBJECT'
            WHEN len(json_keys(body)) = 0 THEN 'EMPTY'
            WHEN is_valid IS NULL THEN 'BAD_ENTRY' END AS problem,
       entries, repeated_keys, has_total, incomplete_entries
FROM statistics_docs docs LEFT JOIN shapes ON shapes.doc_id = docs.doc_id AND is_valid
