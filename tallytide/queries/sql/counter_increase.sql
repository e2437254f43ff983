WITH steps AS (
    SELECT *, lag(value) OVER (PARTITION BY group_name ORDER BY ts) AS previous
    FROM $points
    WHERE metric = 'net_kb' AND value >= 0
)
SELECT group_name, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS steps,
       count(*) FILTER (value < previous) AS resets,
       sum(CASE WHEN value < previous THEN value ELSE value - previous END)::DECIMAL(38, 0)
           AS increase
FROM steps
WHERE previous IS NOT NULL
GROUP BY ALL
