-- Responses with the JSON type of their body, and whether they are usable.
SELECT *,
       CASE WHEN json_valid(body) THEN json_type(body) END AS body_type,
       coalesce(http_status BETWEEN 200 AND 299 AND body_type = 'ARRAY', false) AS good
FROM api_responses
