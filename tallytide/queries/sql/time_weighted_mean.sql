WITH spells AS (
    SELECT *,
           least(lead(ts) OVER (PARTITION BY group_name, metric ORDER BY ts),
                 ts + INTERVAL 1 HOUR) AS ends,
           (ts AT TIME ZONE 'Europe/Moscow')::DATE AS first_day,
           least((first_day + 1)::TIMESTAMP AT TIME ZONE 'Europe/Moscow', ends) AS midnight
    FROM $points
), pieces AS (
    SELECT *, first_day AS local_day, epoch_us(midnight) - epoch_us(ts) AS held FROM spells
    UNION ALL
    SELECT *, first_day + 1, epoch_us(ends) - epoch_us(midnight) FROM spells WHERE ends > midnight
)
SELECT group_name, metric, local_day, sum(held)::BIGINT AS covered_micros,
       sum(value::HUGEINT * held) / sum(held) AS mean_value
FROM pieces
GROUP BY ALL
