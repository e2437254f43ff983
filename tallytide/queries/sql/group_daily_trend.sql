SELECT d.group_name, d.local_day, try_cast(d.cnt AS BIGINT) AS cnt,
       try_cast(sum(e.cnt) AS BIGINT) AS running_cnt,
       try_cast(sum(e.cnt) FILTER (d.local_day - e.local_day <= 6) AS BIGINT) AS week_cnt,
       try_cast(d.cnt - sum(e.cnt) FILTER (d.local_day - e.local_day = 7) AS BIGINT) AS week_change
FROM $daily_sums d
JOIN $daily_sums e ON e.group_name = d.group_name AND e.local_day <= d.local_day
GROUP BY d.group_name, d.local_day, d.cnt
