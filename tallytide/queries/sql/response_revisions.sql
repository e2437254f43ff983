WITH pairs AS (
    SELECT response_id, source_id, lag(response_id) OVER (
        PARTITION BY source_id, from_ge, to_lt ORDER BY fetched_at, response_id) AS previous_id
    FROM $classified_responses
    WHERE good
    QUALIFY previous_id IS NOT NULL
), sums AS (
    SELECT response_id AS id, group_name, sum(cnt) AS cnt
    FROM $answer_facts
    WHERE group_name IS NOT NULL AND cnt IS NOT NULL
    GROUP BY ALL
)
SELECT response_id, previous_id, source_id, group_name,
       try_cast(earlier.cnt AS BIGINT) AS old_cnt, try_cast(later.cnt AS BIGINT) AS new_cnt
FROM (SELECT * FROM pairs JOIN sums ON id = previous_id) earlier
FULL JOIN (SELECT * FROM pairs JOIN sums ON id = response_id) later
    USING (response_id, previous_id, source_id, group_name)
WHERE earlier.cnt IS DISTINCT FROM later.cnt
