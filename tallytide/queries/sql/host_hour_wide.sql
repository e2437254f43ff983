SELECT group_name, utc_hour AS hour_start,
       avg(value) FILTER (metric = 'cpu_pct') AS cpu_pct,
       avg(value) FILTER (metric = 'mem_mb') AS mem_mb,
       avg(value) FILTER (metric = 'disk_mb') AS disk_mb,
       avg(value) FILTER (metric = 'queue_len') AS queue_len,
       avg(value) FILTER (metric = 'temp_c') AS temp_c,
       count(*) FILTER (metric NOT IN ('cpu_pct', 'mem_mb', 'disk_mb', 'queue_len', 'temp_c'))
           AS other_samples
FROM $dated_samples
GROUP BY ALL
