WITH lines AS (
    SELECT *, row_number() OVER (
        ORDER BY group_name, metric, value DESC NULLS FIRST, ts) AS line_number
    FROM metric_samples
)
SELECT line_number, group_name, metric,
       row_number() OVER (PARTITION BY group_name, metric ORDER BY line_number) AS series_rank,
       ts, value
FROM lines
