WITH sums AS (
    SELECT min(ts) AS first_seen, max(ts) AS last_seen, group_name, sum(cnt) AS cnt
    FROM $answer_facts
    JOIN $newest_answers USING (response_id)
    JOIN api_sources USING (source_id)
    WHERE ts >= greatest(from_ts, 0) AND ts < least(to_ts, 10000000000)
    GROUP BY source_id, group_name
)
SELECT * FROM stored_rollups
UNION ALL
SELECT to_timestamp(first_seen), to_timestamp(last_seen), group_name, cnt::INT
FROM sums
WHERE $storable
