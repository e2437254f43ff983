SELECT source_id, source_name, (fetched_at AT TIME ZONE 'UTC')::DATE AS utc_day, count(*) AS polls,
       count(*) FILTER (http_status IS NULL) AS no_answers,
       count(*) FILTER (http_status NOT BETWEEN 200 AND 299) AS http_errors,
       count(*) FILTER (http_status BETWEEN 200 AND 299 AND NOT good) AS bad_bodies,
       count(*) FILTER (good) AS good_polls,
       list(elapsed_ms ORDER BY elapsed_ms)[(count(elapsed_ms) + 1) // 2] AS median_ms,
       list(elapsed_ms ORDER BY elapsed_ms)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
FROM $classified_responses
LEFT JOIN api_sources USING (source_id)
GROUP BY ALL
