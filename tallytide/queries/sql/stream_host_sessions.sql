WITH marked AS (
    SELECT group_name, ts,
           ts > lag(ts) OVER (PARTITION BY group_name ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM metric_samples
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY group_name ORDER BY ts) AS session
    FROM marked
)
SELECT group_name, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS samples
FROM numbered
GROUP BY group_name, session
