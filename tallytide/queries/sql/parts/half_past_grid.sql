-- Every possible series in each of 25 hours that start at half past.
SELECT *, unnest(generate_series(TIMESTAMPTZ '2025-01-01 10:30:00+03',
                                 TIMESTAMPTZ '2025-01-02 10:30:00+03', INTERVAL 1 HOUR))
          AS hour_start
FROM $possible_series
