WITH cells AS (
    SELECT report_id, group_name, s.metric,
           unnest(generate_series(start_ts, end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM $requested_hosts r
    JOIN $possible_series s USING (group_name)
    WHERE report = 'hourly_sum' AND end_ts BETWEEN start_ts AND start_ts + INTERVAL 744 HOUR
), sums AS (
    SELECT report_id, group_name, s.metric,
           start_ts + to_hours((epoch_us(ts) - epoch_us(start_ts)) // 3600000000) AS hour_start,
           sum(value)::DECIMAL(38, 0) AS sum_value
    FROM $requested_hosts r
    JOIN metric_samples s USING (group_name)
    WHERE report = 'hourly_sum' AND ts >= start_ts
    GROUP BY ALL
)
SELECT *
FROM cells
LEFT JOIN sums USING (report_id, group_name, metric, hour_start)
