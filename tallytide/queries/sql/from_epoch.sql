SELECT to_timestamp(ts) AS ts, group_name, cnt
FROM (SELECT * FROM source_facts WHERE ts >= 0 AND ts < 10000000000)
