SELECT suite, release_tag, run_id, sample_seq, ts, label, response_code, elapsed_ms, url,
       failure_message
FROM request_samples LEFT JOIN test_runs USING (run_id)
WHERE response_code IN ('500', '501', '502', '503')
