SELECT doc_id, run_id, arrived_at, entry.key AS label, min(entry.id) AS first_at,
       count(*) AS written, arg_max(entry.type, entry.id) = 'OBJECT' AS is_object,
       arg_max(entry.value, entry.id) AS metrics
FROM statistics_docs,
     json_each(CASE WHEN NOT coalesce(json_valid(body), false) THEN '{}'
                    WHEN json_type(body) = 'OBJECT' THEN body ELSE '{}' END) entry
GROUP BY doc_id, run_id, arrived_at, entry.key
