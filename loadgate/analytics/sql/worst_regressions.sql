SELECT date_trunc('month', make_timestamp(epoch_us(started_at)))::DATE AS month,
       row_number() OVER (PARTITION BY month
                          ORDER BY deviation_pct, run_id, label)::INTEGER AS place,
       suite, run_id, release_tag, label, previous_ms AS p90_previous, p90_ms AS p90_current,
       deviation_pct
FROM ($_series_steps)
WHERE deviation_pct < -10
QUALIFY place <= 20
