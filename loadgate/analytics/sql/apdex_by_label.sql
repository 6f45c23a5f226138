SELECT run_id, grouping(label) = 1 AS is_total,
       CASE WHEN grouping(label) = 1 THEN 'Total' ELSE label END AS label,
       count(*) FILTER (points = 2) AS satisfied, count(*) FILTER (points = 1) AS tolerating,
       count(*) FILTER (points = 0) AS frustrated, avg(points) / 2 AS apdex
FROM (
    SELECT *, CASE WHEN NOT success OR elapsed_ms > 1500 THEN 0
                   WHEN elapsed_ms > 500 THEN 1 ELSE 2 END AS points
    FROM request_samples
    WHERE elapsed_ms >= 0
)
GROUP BY GROUPING SETS ((run_id, label), (run_id))
