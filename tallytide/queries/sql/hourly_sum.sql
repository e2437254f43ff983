SELECT *
FROM $fleet_hourly_sums
WHERE group_name IN ('hub-amber', 'hub-birch')
  AND hour_start BETWEEN '2025-01-01 10:00:00+03' AND '2025-01-02 10:00:00+03'
