WITH names AS (SELECT column_name FROM (DESCRIBE incidents)),
wholes AS (
    UNPIVOT (SELECT id, beat, district, ward, community_area, year FROM incidents)
    ON COLUMNS(*) INTO NAME column_name VALUE value
),
reals AS (
    UNPIVOT (SELECT latitude, longitude FROM incidents)
    ON COLUMNS(*) INTO NAME column_name VALUE value
),
texts AS (
    UNPIVOT (SELECT date, primary_type, description, location_description, arrest, domestic
             FROM incidents)
    ON COLUMNS(*) INTO NAME column_name VALUE value
),
found (column_name, filled, different, min_value, max_value, max_length) AS (
    SELECT column_name, count(*), count(DISTINCT value), min(value), max(value), NULL
    FROM reals WHERE isfinite(value) GROUP BY column_name
    UNION ALL
    SELECT column_name, count(*), count(DISTINCT value), min(value), max(value), NULL
    FROM wholes GROUP BY column_name
    UNION ALL
    SELECT column_name, count(*), count(DISTINCT value), NULL, NULL, max(length(value))::INT
    FROM texts GROUP BY column_name
)
SELECT column_name,
       (SELECT count(*) FROM incidents) AS row_count,
       (SELECT count(*) FROM incidents) - coalesce(filled, 0) AS null_count,
       coalesce(different, 0) AS distinct_count,
       min_value, max_value, max_length
FROM names LEFT JOIN found USING (column_name)
