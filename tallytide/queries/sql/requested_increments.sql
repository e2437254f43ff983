WITH levels AS (
    SELECT report_id, group_name, date_trunc('hour', timezone(zone, ts)) AS hour_start,
           CASE WHEN pick = 'max' THEN max(value) ELSE min(value) END AS level
    FROM $requested_hosts
    JOIN metric_samples USING (group_name, metric)
    WHERE report = 'hourly_increment' AND zone IS NOT NULL
      AND coalesce(pick, 'min') IN ('min', 'max')
    GROUP BY report_id, group_name, hour_start, pick
)
SELECT report_id, group_name, hour_start,
       try_cast(level::HUGEINT - lag(level) OVER series AS BIGINT) AS increment
FROM levels
WINDOW series AS (PARTITION BY report_id, group_name ORDER BY hour_start)
QUALIFY lag(level) OVER series IS NOT NULL
