SELECT group_name, min(ts) AS from_ts, max(ts) AS to_ts, try_cast(sum(cnt) AS BIGINT) AS cnt,
       CASE WHEN min(ts) IS NULL THEN 'null_bound'
            WHEN group_name IS NULL THEN 'null_group'
            WHEN length(group_name) > 200 THEN 'long_group'
            WHEN count(cnt) = 0 THEN 'null_cnt'
            WHEN sum(cnt) NOT BETWEEN -2147483648 AND 2147483647 THEN 'cnt_range' END AS reason
FROM source_facts
GROUP BY group_name, ts::HUGEINT - (ts % 86400 + 86400) % 86400
