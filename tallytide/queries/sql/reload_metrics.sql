SELECT ts, group_name, metric, value
FROM $checked_lines
WHERE reason IS NULL
