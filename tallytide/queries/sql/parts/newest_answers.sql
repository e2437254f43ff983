-- The last good response of every slice.
SELECT response_id
FROM $classified_responses
WHERE good
QUALIFY row_number() OVER (
    PARTITION BY source_id, from_ge, to_lt ORDER BY fetched_at DESC, response_id DESC) = 1
