SELECT request_id, group_name, try_cast(sum(cnt) AS BIGINT) AS cnt,
       min(ts) AS from_ts, max(ts) AS to_ts
FROM (SELECT request_id, from_ts AS low, to_ts AS high, unnest(data_in, recursive := true)
      FROM rollup_requests)
WHERE ts IS NOT NULL AND coalesce(ts >= low, true) AND coalesce(ts < high, true)
GROUP BY ALL
