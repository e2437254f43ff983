-- The facts of every group and UTC hour, with the hour's bounds and the times seen in it.
SELECT to_timestamp(ts // 3600 * 3600) AS from_ts, to_timestamp(ts // 3600 * 3600 + 3600) AS to_ts,
       group_name, sum(cnt) AS cnt, count(*) AS facts,
       to_timestamp(min(ts)) AS first_seen, to_timestamp(max(ts)) AS last_seen
FROM source_facts
WHERE ts >= 0 AND ts < 10000000000
GROUP BY ALL
