SELECT group_name, metric, utc_hour AS hour_start, count(*) AS samples,
       sum(value)::DECIMAL(38, 0) AS sum_value, min(value) AS min_value, max(value) AS max_value
FROM $dated_samples
GROUP BY ALL
