WITH marked AS (
    SELECT *, lag(value) OVER host < 90 OR ts > lag(ts) OVER host + INTERVAL 1 HOUR AS opens
    FROM $points
    WHERE metric = 'cpu_pct'
    WINDOW host AS (PARTITION BY group_name ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY group_name ORDER BY ts) AS run
    FROM marked
    WHERE value >= 90
)
SELECT group_name, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS points, max(value) AS peak_value
FROM numbered
GROUP BY group_name, run
HAVING ended_at >= started_at + INTERVAL 5 MINUTE
