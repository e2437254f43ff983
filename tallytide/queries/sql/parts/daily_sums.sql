-- The sum of every group and local day, from facts with a believable time, a group and a count.
SELECT group_name, (to_timestamp(ts) AT TIME ZONE 'Europe/Moscow')::DATE AS local_day,
       sum(cnt) AS cnt
FROM source_facts
WHERE ts >= 0 AND ts < 10000000000 AND group_name IS NOT NULL AND cnt IS NOT NULL
GROUP BY ALL
