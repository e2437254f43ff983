SELECT group_name, metric, date_trunc('hour', ts AT TIME ZONE 'Europe/Berlin') AS hour_start,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value
FROM metric_samples
GROUP BY ALL
