-- One point per series and instant, holding the greatest value there.
SELECT group_name, metric, ts, max(value) AS value
FROM metric_samples
WHERE value IS NOT NULL
GROUP BY ALL
