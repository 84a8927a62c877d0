SELECT district,
       count(*) AS crime_count,
       (2 * sum(risk_points) + count(*)) // (2 * count(*)) / 1000 AS avg_risk_score,
       rank() OVER (ORDER BY avg_risk_score DESC)::INT AS risk_rank
FROM {{ kept | with_risk }}
WHERE district IS NOT NULL
GROUP BY district
QUALIFY risk_rank <= 5
