SELECT hour_start, min_increment AS increment
FROM $hourly_changes
WHERE group_name = 'hub-amber' AND metric = 'mem_mb' AND previous_low IS NOT NULL
