WITH counts AS (
    SELECT 'city' AS scope, NULL::BIGINT AS district, crime_hour, count(*) AS crime_count
    FROM {{ kept }} GROUP BY crime_hour
    UNION ALL
    SELECT 'district', district, crime_hour, count(*)
    FROM {{ kept }} WHERE district IS NOT NULL GROUP BY district, crime_hour
)
SELECT *, rank() OVER (PARTITION BY district ORDER BY crime_count DESC)::INT AS hour_rank
FROM counts
QUALIFY hour_rank <= 3
