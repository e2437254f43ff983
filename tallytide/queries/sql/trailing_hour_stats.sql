SELECT DISTINCT group_name, metric, ts, count(*) OVER past AS samples,
       sum(value) OVER past / samples AS mean_value, max(value) OVER past AS max_value
FROM metric_samples
WHERE value IS NOT NULL
WINDOW past AS (PARTITION BY group_name, metric ORDER BY epoch_us(ts)
                RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
