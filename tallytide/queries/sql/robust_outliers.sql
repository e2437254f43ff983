WITH medians AS (
    SELECT group_name, metric, local_day,
           list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value
    FROM $dated_samples
    WHERE value IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
), distances AS (
    SELECT *, abs(value::HUGEINT - median_value) AS distance
    FROM $dated_samples
    JOIN medians USING (group_name, metric, local_day)
    WHERE value IS NOT NULL
), deviations AS (
    SELECT group_name, metric, local_day,
           list(distance ORDER BY distance)[(count(*) + 1) // 2] AS mad
    FROM distances
    GROUP BY ALL
)
SELECT DISTINCT group_name, metric, ts, value, median_value, mad::BIGINT AS mad
FROM distances
JOIN deviations USING (group_name, metric, local_day)
WHERE distance > 6 * greatest(mad, 1)
