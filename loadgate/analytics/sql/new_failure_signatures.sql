SELECT run_id, signature, suite, failures, first_seq, first_value(run_id) OVER past AS first_run_id,
       row_number() OVER past - 1 AS earlier_runs, row_number() OVER past = 1 AS is_new
FROM (
    SELECT run_id, suite, started_at,
           regexp_replace(split_part(split_part(failure_message, chr(10), 1), chr(13), 1),
                          '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS signature,
           count(*) AS failures, min(sample_seq) AS first_seq
    FROM request_samples JOIN test_runs USING (run_id)
    WHERE NOT success AND failure_message IS NOT NULL
    GROUP BY ALL
)
WINDOW past AS (PARTITION BY suite, signature ORDER BY started_at, run_id)
