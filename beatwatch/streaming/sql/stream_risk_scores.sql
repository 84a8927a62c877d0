WITH districts AS (SELECT district, count(*) AS n FROM {{ kept }} GROUP BY district),
areas AS (SELECT community_area, count(*) AS n FROM {{ kept }} GROUP BY community_area)
SELECT delivery_id, id,
       coalesce(districts.n, 0) AS district_crime_count,
       coalesce(areas.n, 0) AS community_crime_count,
       (500 * severity_score + 1000 * high_risk_time + district_crime_count + community_crime_count)
           / 1000 AS risk_score
FROM {{ deliveries }} LEFT JOIN districts USING (district) LEFT JOIN areas USING (community_area)
