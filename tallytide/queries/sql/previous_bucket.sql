SELECT group_name, metric, hour_start, high AS level, previous_high AS previous_level
FROM $hourly_changes
