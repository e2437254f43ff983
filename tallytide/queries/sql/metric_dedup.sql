SELECT group_name, metric, ts, max(value) AS value, count(*) AS copies,
       count(DISTINCT value) AS versions
FROM metric_samples
GROUP BY ALL
