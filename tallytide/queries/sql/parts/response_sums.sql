-- The sums of every good response within the slice that it was asked for.
SELECT response_id, group_name, sum(cnt) AS cnt, min(ts) AS from_ts, max(ts) AS to_ts
FROM $answer_facts
WHERE good AND ts >= greatest(from_ge, 0) AND ts < least(to_lt, 10000000000)
GROUP BY ALL
