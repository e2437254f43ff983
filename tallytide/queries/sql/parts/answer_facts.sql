-- One row per element of every array body, with its response's columns and its typed fields.
WITH arrays AS (
    SELECT * EXCLUDE (body),
           json_extract(CASE WHEN body_type = 'ARRAY' THEN body END, '$[*]') AS elements
    FROM $classified_responses
), elements AS (
    SELECT * EXCLUDE (elements),
           unnest(elements) AS element,
           (generate_subscripts(elements, 1) - 1)::INT AS element_index
    FROM arrays
)
SELECT *,
       CASE WHEN json_type(element, '$.ts') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(element ->> '$.ts' AS BIGINT) END AS ts,
       CASE WHEN json_type(element, '$.group_name') = 'VARCHAR'
            THEN element ->> '$.group_name' END AS group_name,
       CASE WHEN json_type(element, '$.cnt') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(element ->> '$.cnt' AS BIGINT) END AS cnt
FROM elements
