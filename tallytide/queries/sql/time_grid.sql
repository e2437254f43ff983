SELECT report_id, unnest(generate_series(start_ts, end_ts, INTERVAL 1 HOUR)) AS hour_start
FROM report_requests
WHERE report = 'hourly_sum'
