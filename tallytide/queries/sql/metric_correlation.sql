SELECT group_name, a.metric AS metric_a, b.metric AS metric_b, count(*) AS shared_hours,
       CASE WHEN min(a.peak_value) < max(a.peak_value) AND min(b.peak_value) < max(b.peak_value)
            THEN corr(a.peak_value, b.peak_value) END AS correlation
FROM $hourly_peaks a
JOIN $hourly_peaks b USING (group_name, hour_start)
WHERE a.metric < b.metric
GROUP BY ALL
HAVING shared_hours >= 24
