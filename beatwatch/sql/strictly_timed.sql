-- The input with date_ts, null unless date is a real time in the one standard layout.
SELECT *,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}')
             AND date NOT LIKE '0000%'
            THEN try_cast(date AS TIMESTAMP) END AS date_ts
FROM $input
