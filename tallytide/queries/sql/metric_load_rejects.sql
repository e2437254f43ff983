SELECT line_id, ts_text, reason
FROM $checked_lines
WHERE reason IS NOT NULL
