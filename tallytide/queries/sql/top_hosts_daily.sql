WITH peaks AS (
    SELECT metric, local_day, group_name,
           max(value) AS peak_value, first(ts ORDER BY value DESC, ts) AS peak_ts
    FROM $dated_samples
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT metric, local_day,
       row_number() OVER (contest ORDER BY peak_value DESC, peak_ts, group_name)::INT AS place,
       group_name, peak_value, peak_ts, count(*) OVER contest AS hosts
FROM peaks
WINDOW contest AS (PARTITION BY metric, local_day)
QUALIFY place <= 10
