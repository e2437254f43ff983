SELECT ts, group_name, metric, value, local_day
FROM $dated_samples
WHERE metric = 'mem_mb' AND ts >= '2025-01-01 10:00:00+03' AND ts < '2025-01-02 10:00:00+03'
