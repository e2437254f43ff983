WITH aged AS (
    SELECT *, (epoch_us(ts) - epoch_us(max(ts) OVER (PARTITION BY group_name))) / 86400e6 AS days
    FROM metric_samples
    WHERE metric = 'disk_mb' AND value IS NOT NULL
)
SELECT group_name, count(*) AS samples, max(ts) AS last_ts,
       regr_slope(value, days) AS growth_per_day,
       regr_intercept(value, days) + 30 * growth_per_day AS forecast_mb,
       CASE WHEN min(value) < max(value) THEN regr_r2(value, days) END AS r_squared
FROM aged
GROUP BY group_name
HAVING samples >= 10 AND min(days) <= -1
