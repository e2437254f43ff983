-- Each series' extremes per local hour, beside those of its previous sampled hour.
SELECT group_name, metric, local_hour AS hour_start, min(value) AS low, max(value) AS high,
       lag(local_hour) OVER series AS previous_hour,
       lag(low) OVER series AS previous_low,
       lag(high) OVER series AS previous_high,
       try_cast(low::HUGEINT - previous_low AS BIGINT) AS min_increment,
       try_cast(high::HUGEINT - previous_high AS BIGINT) AS max_increment
FROM $dated_samples
GROUP BY group_name, metric, local_hour
WINDOW series AS (PARTITION BY group_name, metric ORDER BY local_hour)
