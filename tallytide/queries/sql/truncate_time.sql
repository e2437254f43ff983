SELECT ts, group_name, metric, value, local_hour AS hour_start, local_day::TIMESTAMP AS day_start
FROM $dated_samples
