SELECT group_name, count(*) AS facts,
       count(*) FILTER (ts IS NULL) AS null_ts,
       count(*) FILTER (ts < 0 OR ts >= 10000000000) AS wild_ts,
       count(*) FILTER (cnt IS NULL) AS null_cnt,
       count(*) FILTER (cnt < 0) AS negative_cnt,
       count(*) FILTER (cnt NOT BETWEEN -2147483648 AND 2147483647) AS huge_cnt,
       count(*) - count(DISTINCT (ts, cnt)) AS repeats
FROM source_facts
GROUP BY group_name
