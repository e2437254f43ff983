WITH peaks AS (
    SELECT *, hour(hour_start AT TIME ZONE 'UTC') AS hour_of_day,
           hour_start < '2024-12-30 00:00:00+00' AS training
    FROM $hourly_peaks
    WHERE metric IN ('cpu_pct', 'mem_mb', 'queue_len', 'temp_c')
), baselines AS (
    SELECT group_name, metric, hour_of_day,
           avg(peak_value) AS expected, stddev_samp(peak_value) AS spread
    FROM peaks
    WHERE training
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT group_name, metric, hour_start, peak_value, expected, spread,
       abs(peak_value - expected) > 3 * spread + 0.5 AS anomalous
FROM peaks
JOIN baselines USING (group_name, metric, hour_of_day)
WHERE NOT training
