WITH versions AS (
    SELECT id, updated_on, delivery_id,
           CASE WHEN withdrawn THEN 'withdrawn'
                WHEN primary_type IS NULL THEN 'unknown'
                WHEN primary_type IN ('HOMICIDE', 'CRIMINAL SEXUAL ASSAULT', 'ROBBERY',
                                      'AGGRAVATED ASSAULT', 'BURGLARY', 'MOTOR VEHICLE THEFT')
                THEN 'severe'
                ELSE 'mild' END AS label
    FROM incident_feed
), ends AS (
    SELECT first(label ORDER BY updated_on NULLS FIRST, delivery_id) AS first_class,
           last(label ORDER BY updated_on NULLS FIRST, delivery_id) AS current_class
    FROM versions
    GROUP BY id
)
SELECT first_class, current_class,
       count(*) AS incident_count,
       count(*) / sum(count(*)) OVER (PARTITION BY first_class) AS share
FROM ends
GROUP BY first_class, current_class
