SELECT primary_type,
       count(*) AS crime_count,
       (2 * sum(risk_points) + count(*)) // (2 * count(*)) / 1000 AS avg_risk_score
FROM {{ kept | with_risk }}
GROUP BY primary_type
ORDER BY crime_count DESC, primary_type
