-- Uploaded lines with their instant and the first rule of the metric table that they break.
WITH split AS (
    SELECT *, regexp_extract(
        ts_text,
        '^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
        || '(?: ?([+-])(0\d|1[0-5])(?::?([0-5]\d))?)?\z',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS text
    FROM metric_uploads
), parsed AS (
    SELECT * EXCLUDE (text), (try_cast(text.clock AS TIMESTAMP) - to_minutes(
        CASE WHEN coalesce(text.sign, '') = '' THEN 180
             ELSE (text.sign || '1')::INT
                  * (try_cast(text.hours AS INT) * 60 + coalesce(try_cast(text.minutes AS INT), 0))
        END
    )) AT TIME ZONE 'UTC' AS ts
    FROM split
)
SELECT *, CASE WHEN ts_text IS NULL THEN 'null_ts'
               WHEN ts IS NULL THEN 'bad_ts'
               WHEN group_name IS NULL THEN 'null_group'
               WHEN length(group_name) > 200 THEN 'long_group'
               WHEN metric IS NULL THEN 'null_metric'
               WHEN length(metric) > 200 THEN 'long_metric' END AS reason
FROM parsed
