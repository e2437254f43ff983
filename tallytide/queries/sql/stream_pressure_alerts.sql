WITH minutes AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) AS start FROM metric_samples
)
SELECT DISTINCT group_name, hot.start AS hot_minute, queue.start AS queue_minute
FROM minutes hot
JOIN minutes queue USING (group_name)
WHERE hot.metric = 'cpu_pct' AND hot.value >= 90
  AND queue.metric = 'queue_len' AND queue.value >= 100
  AND queue.start BETWEEN hot.start AND hot.start + INTERVAL 15 MINUTE
