-- The input with date_ts, read from a day alone or from a day and a time.
SELECT *,
       CASE WHEN regexp_full_match(
                     date, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             AND date NOT LIKE '0000%'
            THEN try_cast(date AS TIMESTAMP) END AS date_ts
FROM $input
