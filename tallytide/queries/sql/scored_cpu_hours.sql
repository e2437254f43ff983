-- The rows of cpu_next_hour_forecast, without the prediction.
WITH hours AS (
    SELECT group_name, utc_hour AS hour_start, avg(value) AS mean
    FROM $dated_samples
    WHERE metric = 'cpu_pct' AND value BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT h.group_name, h.hour_start, p.mean AS previous_mean, h.mean AS actual
FROM hours h
JOIN hours p ON p.group_name = h.group_name AND p.hour_start + INTERVAL 1 HOUR = h.hour_start
WHERE h.hour_start >= '2024-12-30 00:00:00+00'
