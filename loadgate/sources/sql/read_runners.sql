WITH polls AS (
    SELECT DISTINCT wait_id, poll_no,
           CASE WHEN http_status = 200 AND json_valid(body) THEN
               CASE WHEN json_type(body, '/runners') = 'ARRAY' THEN body -> '/runners' END
           END AS runners
    FROM runner_polls
), entries AS (
    SELECT wait_id, poll_no, entry.key::INTEGER AS pos,
           CASE WHEN json_type(value, '/id') LIKE '%BIGINT'
                THEN TRY_CAST(value ->> '/id' AS BIGINT) END AS runner_id,
           CASE WHEN json_type(value, '/name') = 'VARCHAR'
                THEN value ->> '/name' END AS runner_name,
           CASE WHEN json_type(value, '/status') = 'VARCHAR' THEN value ->> '/status' END AS status,
           [json_extract_string(name, '') FOR name IN json_extract(value, '$.labels[*].name')
            IF json_type(name) = 'VARCHAR'] AS label_names
    FROM polls, json_each(runners) entry
)
SELECT wait_id, poll_no, pos, runner_id, runner_name, status, label_names,
       coalesce(list_contains(label_names, 'perf'), false) AS has_label,
       coalesce(pos = min(pos) FILTER (list_contains(label_names, 'perf'))
                      OVER (PARTITION BY wait_id, poll_no), false) AS is_watched
FROM polls LEFT JOIN entries USING (wait_id, poll_no)
