SELECT *, row_number() OVER (
    PARTITION BY group_name, metric ORDER BY value DESC NULLS FIRST, ts)::INT AS place
FROM metric_samples
QUALIFY place <= 3
