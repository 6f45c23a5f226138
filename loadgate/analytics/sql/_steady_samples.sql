SELECT request_samples.*, coalesce(duration_s, 150) - coalesce(rampup_s, 10) AS planned_s,
       (epoch_us(ts) - epoch_us(started_at)) / 1e6 AS offset_s
FROM request_samples JOIN test_runs USING (run_id)
WHERE offset_s >= coalesce(rampup_s, 10) AND offset_s < coalesce(duration_s, 150)
