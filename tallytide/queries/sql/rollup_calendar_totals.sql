WITH dated AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain
    FROM (SELECT DISTINCT * FROM stored_rollups)
)
SELECT grain, date_trunc(grain, from_ts AT TIME ZONE 'Europe/Moscow')::DATE AS period_start,
       group_name, count(*) AS rollups, sum(cnt)::BIGINT AS cnt
FROM dated
GROUP BY grain, period_start, ROLLUP (group_name)
