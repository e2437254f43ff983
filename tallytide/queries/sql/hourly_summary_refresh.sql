WITH samples AS (
    SELECT ts, group_name, metric, value, NULL AS line_id FROM metric_samples
    UNION ALL
    SELECT ts, group_name, metric, value, line_id FROM $checked_lines WHERE reason IS NULL
)
SELECT group_name, metric, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS samples,
       count(line_id) AS uploaded, min(value) AS min_value, max(value) AS max_value,
       sum(value)::DECIMAL(38, 0) AS sum_value
FROM samples
GROUP BY ALL
