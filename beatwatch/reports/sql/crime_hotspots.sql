SELECT community_area,
       count(*) AS crime_count,
       (200 * sum(severity_score) + count(*)) // (2 * count(*)) / 100 AS avg_severity,
       round(avg(latitude), 6) AS center_latitude,
       round(avg(longitude), 6) AS center_longitude
FROM {{ kept }}
WHERE community_area IS NOT NULL
GROUP BY community_area
ORDER BY crime_count DESC, community_area
