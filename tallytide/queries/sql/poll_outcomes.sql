WITH sums AS (
    SELECT response_id, count(*) AS made, count(*) FILTER (NOT $storable) AS rejected
    FROM $response_sums
    GROUP BY response_id
)
SELECT response_id,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN body_type IS NULL THEN 'bad_json'
            WHEN body_type <> 'ARRAY' THEN 'not_array'
            WHEN made IS NULL THEN 'empty'
            WHEN rejected > 0 THEN 'rejected' ELSE 'written' END AS outcome,
       outcome = 'written' AS success,
       json_array_length(CASE WHEN good THEN body ELSE '[]' END)::BIGINT AS rows_read,
       coalesce(made, 0) AS groups_made, coalesce(rejected, 0) AS groups_rejected
FROM $classified_responses
LEFT JOIN sums USING (response_id)
