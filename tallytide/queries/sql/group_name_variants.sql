WITH names AS (
    SELECT group_name, count(*) AS facts,
           trim(regexp_replace(lower(nfc_normalize(group_name)), '[ \t\r\n]+', ' ', 'g'), ' ')
               AS normal_name
    FROM source_facts
    WHERE group_name IS NOT NULL
    GROUP BY group_name
)
SELECT group_name, normal_name,
       first(group_name) OVER (family ORDER BY facts DESC, group_name) AS main_name,
       count(*) OVER family AS spellings, facts
FROM names
WINDOW family AS (PARTITION BY normal_name)
QUALIFY spellings > 1
