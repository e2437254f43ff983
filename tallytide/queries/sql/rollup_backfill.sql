SELECT (first_seen AT TIME ZONE 'UTC')::DATE AS utc_day,
       first_seen AS from_ts, last_seen AS to_ts, group_name, cnt::INT AS cnt
FROM $hourly_fact_sums
WHERE $storable
