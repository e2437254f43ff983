SELECT group_name, metric,
       row_number() OVER (PARTITION BY group_name, metric ORDER BY value DESC, ts)::INT AS place,
       ts, value
FROM metric_samples
WHERE value IS NOT NULL
QUALIFY place <= 3
