SELECT CASE WHEN local_day < DATE '2024-12-01' THEN 'day' ELSE 'hour' END AS tier,
       group_name, metric,
       CASE WHEN local_day < DATE '2024-12-01'
            THEN local_day::TIMESTAMP AT TIME ZONE 'Europe/Moscow'
            ELSE utc_hour END AS ts,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value,
       sum(value)::DECIMAL(38, 0) AS sum_value
FROM $dated_samples
WHERE local_day < DATE '2024-12-30'
GROUP BY ALL
UNION ALL
SELECT 'raw', group_name, metric, ts, 1, value, value, value
FROM $dated_samples
WHERE local_day >= DATE '2024-12-30'
