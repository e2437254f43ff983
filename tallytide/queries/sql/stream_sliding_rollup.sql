WITH windows AS (
    SELECT *, ts // 900 * 900 - unnest([0, 900, 1800, 2700]) AS start
    FROM source_facts
    WHERE ts >= 0 AND ts < 10000000000 AND group_name IS NOT NULL AND cnt IS NOT NULL
)
SELECT to_timestamp(start) AS from_ts, to_timestamp(start + 3600) AS to_ts, group_name,
       count(*) AS facts, try_cast(sum(cnt) AS BIGINT) AS cnt
FROM windows
GROUP BY ALL
