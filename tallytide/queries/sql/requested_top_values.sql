SELECT report_id, group_name, s.metric,
       row_number() OVER (
           PARTITION BY report_id, group_name, s.metric ORDER BY value DESC NULLS FIRST, ts
       )::INT AS place,
       ts, value
FROM $requested_hosts r
JOIN metric_samples s USING (group_name)
WHERE report = 'top_values' AND coalesce(ts >= start_ts, true) AND coalesce(ts < end_ts, true)
QUALIFY place <= coalesce(top_k, 3)
