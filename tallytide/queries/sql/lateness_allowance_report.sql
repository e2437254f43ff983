WITH rollups AS (
    SELECT ts // 3600 AS hour, group_name, allowance_seconds, count(*) AS facts,
           count(*) FILTER (
               epoch_us(arrived_at) >= ((ts // 3600 + 1) * 3600 + allowance_seconds) * 1000000
           ) AS late
    FROM fact_arrivals, unnest([0, 10, 60, 600, 3600, 7200, 21600, 86400]) AS t(allowance_seconds)
    WHERE ts >= 0 AND ts < 10000000000
    GROUP BY ALL
)
SELECT DATE '1970-01-01' + (hour // 24)::INT AS utc_day, allowance_seconds,
       sum(facts)::BIGINT AS facts, sum(late)::BIGINT AS late_facts, count(*) AS rollups,
       count(*) FILTER (late > 0) AS incomplete_rollups,
       count(*) FILTER (late = rollups.facts) AS lost_rollups
FROM rollups
GROUP BY ALL
