SELECT group_name, metric, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples,
       count(*) - count(value) AS null_values, count(DISTINCT ts) AS instants,
       count(*) OVER (PARTITION BY group_name) AS host_metrics,
       count(*) OVER (PARTITION BY metric) AS metric_hosts,
       last_ts + INTERVAL 24 HOUR < max(last_ts) OVER () AS stale
FROM metric_samples
GROUP BY group_name, metric
