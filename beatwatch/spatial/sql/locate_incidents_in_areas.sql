WITH edges AS (
    SELECT community_area AS area, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM community_areas
    WHERE len(boundary) >= 3 AND len(boundary)
        = len([p FOR p IN boundary IF isfinite(p.latitude) AND isfinite(p.longitude)])
),
inside AS (
    SELECT p.latitude, p.longitude, area
    FROM (SELECT DISTINCT latitude, longitude FROM {{ kept }}) p
    JOIN edges ON p.latitude >= least(a.latitude, b.latitude)
              AND p.latitude < greatest(a.latitude, b.latitude)
    WHERE p.longitude < a.longitude
        + (b.longitude - a.longitude) * (p.latitude - a.latitude) / (b.latitude - a.latitude)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
located AS (SELECT latitude, longitude, min(area) AS located_area FROM inside GROUP BY ALL)
SELECT id, community_area, located_area,
       CASE WHEN located_area IS NULL THEN 'outside'
            WHEN community_area IS NULL THEN 'filled'
            WHEN community_area = located_area THEN 'confirmed'
            ELSE 'conflict' END AS status
FROM {{ kept }} LEFT JOIN located USING (latitude, longitude)
