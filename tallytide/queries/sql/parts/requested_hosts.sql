-- One row per request and distinct host, with the request's zone if that is a known one.
SELECT * EXCLUDE (group_names), unnest(list_distinct(group_names)) AS group_name
FROM report_requests
LEFT JOIN (SELECT name AS zone FROM pg_timezone_names() WHERE name = 'UTC' OR name LIKE '%/%')
    ON zone = coalesce(tz, 'Europe/Moscow')
