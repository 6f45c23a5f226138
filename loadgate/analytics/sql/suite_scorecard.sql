SELECT suite, month, count(*) AS runs, count(*) FILTER (passed) AS passed_runs,
       100 * passed_runs / runs AS pass_pct, sum(samples)::BIGINT AS samples,
       sum(total_5xx)::BIGINT AS total_5xx
FROM (SELECT *, date_trunc('month', make_timestamp(epoch_us(started_at)))::DATE AS month
      FROM ($_judged_runs))
GROUP BY CUBE (suite, month)
HAVING count(*) > 0
