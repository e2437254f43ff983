SELECT * FROM stored_rollups ORDER BY group_name, cnt DESC, from_ts, to_ts
