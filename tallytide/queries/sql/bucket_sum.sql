SELECT group_name, metric,
       time_bucket(INTERVAL 2 HOUR, ts, TIMESTAMPTZ '2025-01-01 10:30:00+03') AS bucket_start,
       bucket_start + INTERVAL 2 HOUR AS bucket_end,
       count(*) AS samples, sum(value)::DECIMAL(38, 0) AS sum_value
FROM metric_samples
GROUP BY group_name, metric, bucket_start
