SELECT group_name, local_day::TIMESTAMP AS day_date,
       min(value) AS min_value,
       first(metric ORDER BY value, ts, metric) FILTER (value IS NOT NULL) AS min_metric,
       first(ts ORDER BY value, ts, metric) FILTER (value IS NOT NULL) AS min_ts,
       max(value) AS max_value,
       first(metric ORDER BY value DESC, ts, metric) FILTER (value IS NOT NULL) AS max_metric,
       first(ts ORDER BY value DESC, ts, metric) FILTER (value IS NOT NULL) AS max_ts
FROM $dated_samples
GROUP BY ALL
