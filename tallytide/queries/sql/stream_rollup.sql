SELECT response_id, to_timestamp(from_ts) AS from_ts, to_timestamp(to_ts) AS to_ts,
       group_name, cnt::INT AS cnt
FROM $response_sums
WHERE $storable
