SELECT report_id, group_name, timezone(zone, ts)::DATE::TIMESTAMP AS day_date,
       min(value) AS min_value, max(value) AS max_value
FROM $requested_hosts
JOIN metric_samples USING (group_name)
WHERE report = 'daily_min_max' AND zone IS NOT NULL
  AND coalesce(ts >= start_ts, true) AND coalesce(ts < end_ts, true)
GROUP BY ALL
