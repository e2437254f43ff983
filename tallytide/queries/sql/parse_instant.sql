SELECT line_id, ts_text, ts FROM $checked_lines
