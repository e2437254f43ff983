WITH polls AS (
    SELECT *, count(*) FILTER (good) OVER (
        PARTITION BY source_id ORDER BY fetched_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_good
    FROM $classified_responses
)
SELECT source_id, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
       min(fetched_at) AS started_at, max(fetched_at) FILTER (NOT good) AS last_failed_at,
       count(*) FILTER (NOT good) AS failures, count(*) FILTER (http_status IS NULL) AS timeouts,
       max(fetched_at) FILTER (good) AS recovered_at
FROM polls
GROUP BY source_id, earlier_good
HAVING failures >= 2
