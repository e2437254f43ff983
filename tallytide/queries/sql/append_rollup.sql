WITH sums AS (
    SELECT to_timestamp(min(ts)) AS from_ts, to_timestamp(max(ts)) AS to_ts,
           group_name, sum(cnt) AS cnt
    FROM source_facts
    WHERE ts >= 1754475000 AND ts < 1755510000
    GROUP BY group_name
), batch AS (
    SELECT * REPLACE (cnt::INT AS cnt) FROM sums WHERE $storable
)
SELECT * FROM stored_rollups
UNION ALL SELECT * FROM batch
UNION ALL SELECT * FROM batch
