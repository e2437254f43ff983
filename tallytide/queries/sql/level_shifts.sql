WITH cuts AS (
    SELECT group_name, hour_start AS shift_at,
           count(*) OVER earlier AS hours_before, count(*) OVER later AS hours_after,
           sum(peak_value) OVER earlier AS sum_before, sum(peak_value) OVER later AS sum_after
    FROM $hourly_peaks
    WHERE metric = 'mem_mb'
    WINDOW host AS (PARTITION BY group_name ORDER BY hour_start),
           earlier AS (host ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (host ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT group_name, shift_at, hours_before, hours_after,
       sum_before / hours_before AS mean_before, sum_after / hours_after AS mean_after
FROM cuts
WHERE hours_before >= 12 AND hours_after >= 12 AND hours_before + hours_after >= 48
QUALIFY row_number() OVER (
    PARTITION BY group_name
    ORDER BY pow(sum_before * hours_after - sum_after * hours_before, 2)
             / (hours_before * hours_after) DESC, shift_at) = 1
