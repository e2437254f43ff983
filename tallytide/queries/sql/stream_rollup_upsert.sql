SELECT source_id, from_ge, to_lt, group_name, response_id, try_cast(sum(cnt) AS BIGINT) AS cnt
FROM $answer_facts
JOIN $newest_answers USING (response_id)
WHERE ts IS NOT NULL AND group_name IS NOT NULL AND cnt IS NOT NULL
  AND coalesce(ts >= from_ge, true) AND coalesce(ts < to_lt, true)
GROUP BY ALL
