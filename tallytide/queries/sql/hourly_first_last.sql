SELECT group_name, metric, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
       min(ts) AS open_ts, arg_min(value, ts) AS open_value,
       max(ts) AS close_ts, arg_max(value, ts) AS close_value,
       try_cast(open_value::HUGEINT - lag(open_value) OVER (
           PARTITION BY group_name, metric ORDER BY hour_start) AS BIGINT) AS open_change
FROM $points
GROUP BY group_name, metric, hour_start
