SELECT group_name, metric, ts, value
FROM $dated_samples
WHERE local_hour = TIMESTAMP '2025-01-01 10:00:00'
QUALIFY row_number() OVER (PARTITION BY group_name, metric ORDER BY value DESC NULLS FIRST, ts) <= 3
