SELECT source_id, response_id, element_index, ts, group_name, cnt
FROM $answer_facts AS fact
WHERE good AND ts >= coalesce(from_ge, 0) AND ts < coalesce(to_lt, 10000000000)
  AND NOT EXISTS (
    FROM $classified_responses AS newer
    WHERE newer.good AND newer.source_id = fact.source_id
      AND (newer.fetched_at, newer.response_id) > (fact.fetched_at, fact.response_id)
      AND fact.ts >= coalesce(newer.from_ge, 0) AND fact.ts < coalesce(newer.to_lt, 10000000000))
