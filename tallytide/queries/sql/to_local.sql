SELECT report_id, timezone(name, start_ts) AS local_start, timezone(name, end_ts) AS local_end
FROM report_requests
LEFT JOIN pg_timezone_names()
    ON name = coalesce(tz, 'Europe/Moscow') AND (name = 'UTC' OR name LIKE '%/%')
