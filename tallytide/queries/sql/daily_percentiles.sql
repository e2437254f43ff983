WITH days AS (
    SELECT group_name, metric, local_day, count(*) AS samples, list(value ORDER BY value) AS sorted
    FROM $dated_samples
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT group_name, metric, local_day, samples,
       sorted[(50 * samples + 99) // 100] AS p50,
       sorted[(95 * samples + 99) // 100] AS p95,
       sorted[(99 * samples + 99) // 100] AS p99
FROM days
