SELECT DISTINCT group_name, metric FROM metric_samples
