WITH city AS (
    SELECT primary_type, count(*) / sum(count(*)) OVER () AS city_share
    FROM {{ kept }} GROUP BY primary_type
)
SELECT community_area, primary_type,
       count(*) AS crime_count,
       rank() OVER (PARTITION BY community_area ORDER BY count(*) DESC)::INT AS type_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY community_area) AS area_share,
       area_share / city_share AS city_ratio
FROM {{ kept }} JOIN city USING (primary_type)
WHERE community_area IS NOT NULL
GROUP BY community_area, primary_type, city_share
QUALIFY type_rank <= 3
