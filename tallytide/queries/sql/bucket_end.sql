SELECT *, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '2025-01-01 10:30:00+03') AS bucket_start,
       bucket_start + INTERVAL 1 HOUR AS bucket_end
FROM metric_samples
