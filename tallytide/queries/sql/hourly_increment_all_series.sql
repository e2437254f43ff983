SELECT group_name, metric, hour_start, previous_hour, min_increment, max_increment
FROM $hourly_changes
WHERE previous_low IS NOT NULL
