WITH RECURSIVE points AS MATERIALIZED (
    SELECT row_number() OVER () AS point, latitude, longitude, community_area FROM {{ on_globe }}
),
centers AS (
    SELECT 0 AS step, community_area AS center_id, avg(latitude) AS y, avg(longitude) AS x,
           0::BIGINT AS crime_count
    FROM points WHERE community_area IS NOT NULL GROUP BY community_area
    UNION ALL
    SELECT step + 1, center_id, coalesce(avg(latitude), y), coalesce(avg(longitude), x),
           count(point)
    FROM centers LEFT JOIN (
        SELECT point, latitude, longitude,
               min({'distance': (latitude - y) * (latitude - y) + (longitude - x) * (longitude - x),
                    'id': center_id}).id AS center_id
        FROM points JOIN centers ON step < 10
        GROUP BY point, latitude, longitude
    ) USING (center_id)
    WHERE step < 10
    GROUP BY step, center_id, y, x
)
SELECT center_id, y AS center_latitude, x AS center_longitude, crime_count
FROM centers
WHERE step = 10
