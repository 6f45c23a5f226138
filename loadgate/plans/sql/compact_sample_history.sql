SELECT run_id, make_timestamp(epoch_us(ts))::DATE AS day, sum(copies)::BIGINT AS rows_read,
       count(*) AS rows_kept, rows_read - rows_kept AS copies_removed,
       min(sample_seq) AS first_seq, max(sample_seq) AS last_seq,
       coalesce(sum(bytes), 0)::BIGINT AS bytes_received
FROM (SELECT run_id, sample_seq, ts, bytes, count(*) AS copies FROM request_samples GROUP BY ALL)
GROUP BY run_id, day
