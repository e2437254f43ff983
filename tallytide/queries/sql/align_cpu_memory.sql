SELECT c.group_name, c.ts, c.value AS cpu_pct,
       CASE WHEN m.ts + INTERVAL 30 MINUTE >= c.ts THEN m.ts END AS mem_ts,
       CASE WHEN m.ts + INTERVAL 30 MINUTE >= c.ts THEN m.value END AS mem_mb
FROM (SELECT * FROM metric_samples WHERE metric = 'cpu_pct') c
ASOF LEFT JOIN (SELECT * FROM $points WHERE metric = 'mem_mb') m
    ON m.group_name = c.group_name AND c.ts >= m.ts
