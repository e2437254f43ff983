SELECT group_name, metric, max(ts) AS last_seen, max(ts) FILTER (value IS NOT NULL) AS value_ts,
       first(value ORDER BY ts DESC, value DESC) FILTER (value IS NOT NULL) AS value
FROM metric_samples
GROUP BY ALL
