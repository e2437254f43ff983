-- The rows of overload_risk, without the risk.
SELECT group_name, h.hour_start, h.peak_value >= 90 AS overloaded
FROM $hourly_peaks h
JOIN $hourly_peaks p USING (group_name, metric)
WHERE metric = 'cpu_pct' AND p.hour_start + INTERVAL 1 HOUR = h.hour_start
  AND h.hour_start >= '2024-12-30 00:00:00+00'
