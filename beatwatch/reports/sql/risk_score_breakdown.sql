SELECT district,
       count(*) AS crime_count,
       (2 * sum(risk_points) + count(*)) // (2 * count(*)) / 1000 AS avg_risk_score,
       (1000 * sum(severity_score) + count(*)) // (2 * count(*)) / 1000 AS severity_part,
       (2000 * sum(high_risk_time) + count(*)) // (2 * count(*)) / 1000 AS night_part,
       any_value(district_crime_count) / 1000 AS district_part,
       (2 * sum(community_crime_count) + count(*)) // (2 * count(*)) / 1000 AS area_part,
       (2000 * sum(district_crime_count + community_crime_count) + sum(risk_points))
           // (2 * sum(risk_points)) / 1000 AS frequency_share
FROM {{ kept | with_risk }}
GROUP BY district
