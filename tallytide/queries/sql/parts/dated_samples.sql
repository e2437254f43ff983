-- Samples with their UTC hour, and their hour and day in the home zone.
SELECT *,
       time_bucket(INTERVAL 1 HOUR, ts) AS utc_hour,
       date_trunc('hour', ts AT TIME ZONE 'Europe/Moscow') AS local_hour,
       (ts AT TIME ZONE 'Europe/Moscow')::DATE AS local_day
FROM metric_samples
