WITH RECURSIVE regressions AS MATERIALIZED (
    SELECT DISTINCT {'suite': suite, 'label': label} AS series, target_host,
           make_timestamp(epoch_us(started_at))::DATE AS day
    FROM ($_series_steps)
    WHERE deviation_pct < -10 AND target_host IS NOT NULL
), links AS MATERIALIZED (
    SELECT one.series AS here, other.series AS there
    FROM regressions one JOIN regressions other USING (target_host, day)
    GROUP BY ALL
    HAVING count(*) >= 2
), reach AS (
    SELECT series, series AS member FROM regressions
    UNION
    SELECT series, there FROM reach JOIN links ON here = member
)
SELECT series.suite AS suite, series.label AS label, occasions, min(member).suite AS group_suite,
       min(member).label AS group_label, count(*) AS group_size
FROM reach
JOIN (SELECT series, count(*) AS occasions FROM regressions GROUP BY series) USING (series)
GROUP BY series, occasions
