WITH wanted AS (
    SELECT source_id, coalesce(from_ts, 0) AS low, coalesce(to_ts, 10000000000) AS high
    FROM api_sources
), covered AS (
    SELECT source_id, coalesce(from_ge, 0) AS low, coalesce(to_lt, 10000000000) AS high
    FROM $classified_responses
    WHERE good AND low < high
), starts AS (
    -- A gap can only start where the wanted range starts or where a covered one ends.
    SELECT source_id, low AS gap_from FROM wanted
    UNION SELECT source_id, high FROM covered
)
SELECT s.source_id, gap_from,
       least(w.high, (SELECT min(c.low) FROM covered c
                      WHERE c.source_id = s.source_id AND c.high > gap_from)) AS gap_to
FROM starts s
JOIN wanted w ON w.source_id = s.source_id
WHERE gap_from >= w.low AND gap_from < gap_to
