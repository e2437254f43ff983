SELECT group_name, metric, hour_start, min_increment AS increment
FROM $hourly_changes
WHERE previous_low IS NOT NULL
