WITH fresh AS (
    SELECT from_ts, to_ts, group_name, cnt::INT AS cnt FROM $hourly_fact_sums WHERE $storable
)
SELECT *, 'kept' AS merge_action
FROM stored_rollups ANTI JOIN fresh USING (from_ts, to_ts, group_name)
UNION ALL
SELECT *, 'updated' FROM fresh SEMI JOIN stored_rollups USING (from_ts, to_ts, group_name)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN stored_rollups USING (from_ts, to_ts, group_name)
