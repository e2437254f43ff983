SELECT group_name, metric, hour_start, sum(value)::DECIMAL(38, 0) AS sum_value
FROM $half_past_grid
LEFT JOIN (
    SELECT *, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '2025-01-01 10:30:00+03') AS hour_start
    FROM metric_samples
) USING (group_name, metric, hour_start)
GROUP BY ALL
