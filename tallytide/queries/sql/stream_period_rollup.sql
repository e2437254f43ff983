SELECT from_ts, to_ts, group_name, try_cast(cnt AS BIGINT) AS cnt, facts
FROM $hourly_fact_sums
