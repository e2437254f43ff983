SELECT from_ts, to_ts, group_name, cnt, count(*) AS copies,
       count(*) OVER (PARTITION BY from_ts, to_ts, group_name) > 1 AS conflicting
FROM stored_rollups
GROUP BY from_ts, to_ts, group_name, cnt
