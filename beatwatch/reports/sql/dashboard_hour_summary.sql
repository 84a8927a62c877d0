SELECT crime_hour,
       count(*) AS crime_count,
       (2 * sum(risk_points) + count(*)) // (2 * count(*)) / 1000 AS avg_risk_score,
       (2000 * sum(high_severity_target) + count(*)) // (2 * count(*)) / 1000 AS high_severity_rate
FROM {{ kept | with_risk }}
GROUP BY crime_hour
ORDER BY crime_hour
