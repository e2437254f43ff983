WITH ranked AS (
    SELECT *, least(row_number() OVER (day ORDER BY cnt DESC, group_name), 11)::INT AS place,
           sum(cnt) OVER day AS day_cnt
    FROM $daily_sums
    WINDOW day AS (PARTITION BY local_day)
)
SELECT local_day, place, CASE WHEN place <= 10 THEN group_name END AS group_name,
       count(*) AS group_count, try_cast(sum(cnt) AS BIGINT) AS cnt,
       try_cast(day_cnt AS BIGINT) AS day_cnt
FROM ranked
GROUP BY ALL
