SELECT DISTINCT
       CASE WHEN received_at > ts + INTERVAL 1 HOUR THEN 'late' ELSE 'on_time' END AS route,
       ts, group_name, metric, value
FROM $checked_lines
WHERE reason IS NULL
