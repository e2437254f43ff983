WITH fields AS (
    SELECT source_id, response_id, fetched_at, f.key AS field_name,
           CASE WHEN f.type = 'VARCHAR' THEN 'string'
                WHEN f.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(f.type)
                WHEN regexp_full_match(f.value, '-?\d+') THEN 'integer'
                ELSE 'number' END AS json_type
    FROM (SELECT * FROM $answer_facts WHERE good AND json_type(element) = 'OBJECT'),
         json_each(element) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY response_id, element_index, f.key)
)
SELECT source_id, field_name, json_type, count(*) AS objects,
       count(DISTINCT response_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields
GROUP BY ALL
