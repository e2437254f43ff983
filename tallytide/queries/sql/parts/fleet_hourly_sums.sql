-- The sum for every host, every metric and every hour of the first two local days of 2025.
WITH cells AS (
    SELECT *, unnest(range(TIMESTAMPTZ '2025-01-01 00:00:00+03',
                           TIMESTAMPTZ '2025-01-03 00:00:00+03', INTERVAL 1 HOUR)) AS utc_hour
    FROM $possible_series
)
SELECT group_name, metric, utc_hour AS hour_start, sum(value)::DECIMAL(38, 0) AS sum_value
FROM cells
LEFT JOIN $dated_samples USING (group_name, metric, utc_hour)
GROUP BY ALL
