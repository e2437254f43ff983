WITH gaps AS (
    SELECT group_name, metric, ts AS last_seen,
           lead(ts) OVER (PARTITION BY group_name, metric ORDER BY ts) AS resumed_at
    FROM $points
    QUALIFY coalesce(resumed_at, (SELECT max(ts) FROM metric_samples)) > ts + INTERVAL 2 HOUR
)
SELECT g.*, count(s.ts) AS null_samples
FROM gaps g
LEFT JOIN (SELECT * FROM metric_samples WHERE value IS NULL) s
    ON s.group_name = g.group_name AND s.metric = g.metric
   AND s.ts > last_seen AND s.ts < coalesce(resumed_at, 'infinity')
GROUP BY ALL
