SELECT group_name, local_day::TIMESTAMP AS day_date,
       min(value) AS min_value, max(value) AS max_value
FROM $dated_samples
WHERE group_name = 'hub-amber' AND local_day = DATE '2025-01-01'
GROUP BY ALL
