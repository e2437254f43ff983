SELECT group_name, metric, hour_start, high AS level FROM $hourly_changes
