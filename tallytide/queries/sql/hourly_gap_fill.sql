WITH hours AS (
    SELECT *, lead(peak_value) OVER series AS next_peak,
           (epoch_us(lead(hour_start) OVER series) - epoch_us(hour_start)) // 3600000000 AS apart
    FROM $hourly_peaks
    WINDOW series AS (PARTITION BY group_name, metric ORDER BY hour_start)
)
SELECT group_name, metric, hour_start, true AS observed,
       peak_value AS carried, peak_value::DOUBLE AS interpolated
FROM hours
UNION ALL
SELECT group_name, metric, hour_start + to_hours(step), false, peak_value,
       (peak_value::HUGEINT * apart + (next_peak::HUGEINT - peak_value) * step) / apart
FROM (SELECT *, unnest(range(1, apart)) AS step FROM hours WHERE apart <= 24)
