WITH today AS (
    SELECT * FROM $dated_samples WHERE local_day = DATE '2025-01-01'
), figures AS (
    (SELECT 'top_values' AS report, group_name, value::HUGEINT AS figure
     FROM today
     QUALIFY row_number() OVER (
         PARTITION BY group_name, metric ORDER BY value DESC NULLS FIRST) <= 3)
    UNION ALL
    SELECT 'hourly_sum', group_name, sum_value::HUGEINT
    FROM $fleet_hourly_sums
    WHERE hour_start < '2025-01-02 00:00:00+03'
    UNION ALL
    SELECT 'hourly_increment', group_name, min_increment
    FROM $hourly_changes
    WHERE hour_start::DATE = DATE '2025-01-01' AND previous_low IS NOT NULL
    UNION ALL
    SELECT 'daily_min_max', group_name, min(value)::HUGEINT + max(value)
    FROM today
    GROUP BY group_name
)
SELECT report, group_name, count(*) AS rows_written, sum(figure)::DECIMAL(38, 0) AS total
FROM figures
GROUP BY ALL
