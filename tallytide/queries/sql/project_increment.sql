SELECT group_name, metric, hour_start, max_increment AS increment
FROM $hourly_changes
WHERE previous_high IS NOT NULL
