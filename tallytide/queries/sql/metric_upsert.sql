WITH winners AS (
    SELECT ts, group_name, metric, value, line_id
    FROM $checked_lines
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_name, metric, ts ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM metric_samples ANTI JOIN winners USING (group_name, metric, ts)
