-- Every host with every metric, whether or not the pair occurs.
SELECT group_name, unnest((SELECT list(DISTINCT metric) FROM metric_samples)) AS metric
FROM (SELECT DISTINCT group_name FROM metric_samples)
