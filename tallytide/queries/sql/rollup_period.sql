SELECT group_name, try_cast(sum(cnt) AS BIGINT) AS cnt,
       1754475000::BIGINT AS from_ts, 1755510000::BIGINT AS to_ts
FROM source_facts
WHERE ts >= 1754475000 AND ts < 1755510000
GROUP BY group_name
