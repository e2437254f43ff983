-- Each series' greatest value in every UTC hour in which it has one.
SELECT group_name, metric, utc_hour AS hour_start, max(value) AS peak_value
FROM $dated_samples
WHERE value IS NOT NULL
GROUP BY ALL
