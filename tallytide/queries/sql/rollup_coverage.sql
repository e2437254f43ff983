WITH periods AS (
    SELECT DISTINCT group_name, from_ts, to_ts FROM stored_rollups WHERE from_ts <= to_ts
), marked AS (
    SELECT *,
           from_ts > max(to_ts) OVER (
               PARTITION BY group_name ORDER BY from_ts, to_ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens,
           (SELECT count(*) FROM periods o
            WHERE o.group_name = p.group_name AND o.from_ts <= p.from_ts AND p.from_ts < o.to_ts
           ) AS depth
    FROM periods p
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY group_name ORDER BY from_ts, to_ts) AS stretch
    FROM marked
)
SELECT group_name, min(from_ts) AS stretch_from, max(to_ts) AS stretch_to,
       count(*) AS periods, max(depth) AS max_depth
FROM numbered
GROUP BY group_name, stretch
