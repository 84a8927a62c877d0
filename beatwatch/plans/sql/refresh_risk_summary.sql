WITH at_first AS (SELECT district AS code, count(*) AS n FROM {{ kept }} GROUP BY district)
SELECT district,
       count(*) AS crime_count,
       (2 * sum(risk_points) + count(*)) // (2 * count(*)) / 1000 AS avg_risk_score,
       (2000 * sum(high_severity_target) + count(*)) // (2 * count(*)) / 1000 AS high_severity_rate,
       count(*) - coalesce(any_value(n), 0) AS count_change
FROM {{ merged | strictly_timed | cleaned | flagged | with_risk }}
LEFT JOIN at_first ON district IS NOT DISTINCT FROM code
GROUP BY district
