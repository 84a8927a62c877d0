SELECT district,
       count(*) AS crime_count,
       (2 * sum(risk_points) + count(*)) // (2 * count(*)) / 1000 AS avg_risk_score,
       (2000 * sum(high_severity_target) + count(*)) // (2 * count(*)) / 1000 AS high_severity_rate,
       (2000 * sum(arrest_flag) + count(*)) // (2 * count(*)) / 1000 AS avg_arrest_rate,
       (2000 * sum(domestic_flag) + count(*)) // (2 * count(*)) / 1000 AS avg_domestic_rate
FROM {{ kept | with_risk }}
GROUP BY district
ORDER BY district NULLS LAST
