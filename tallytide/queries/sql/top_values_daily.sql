SELECT group_name, metric, local_day,
       row_number() OVER (
           PARTITION BY group_name, metric, local_day ORDER BY value DESC NULLS FIRST, ts
       )::INT AS place,
       ts, value
FROM $dated_samples
QUALIFY place <= 3
