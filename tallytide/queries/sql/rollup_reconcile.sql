WITH periods AS (
    SELECT DISTINCT *, epoch_us(from_ts) AS low, epoch_us(to_ts) AS high,
           low % 3600000000 = 0 AND high - low = 3600000000 AS clock_hour
    FROM stored_rollups
)
SELECT from_ts, to_ts, p.group_name, p.cnt, count(f.cnt) AS facts,
       try_cast(sum(f.cnt) AS BIGINT) AS source_cnt,
       CASE WHEN count(f.cnt) = 0 THEN 'no_facts'
            WHEN sum(f.cnt) = p.cnt THEN 'equal' ELSE 'differs' END AS verdict
FROM periods p
LEFT JOIN source_facts f
    ON f.group_name = p.group_name
   AND f.ts::HUGEINT * 1000000 BETWEEN low AND high - clock_hour::INT
GROUP BY from_ts, to_ts, p.group_name, p.cnt
