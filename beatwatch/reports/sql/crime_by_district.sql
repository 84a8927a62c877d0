SELECT district,
       count(*) AS crime_count,
       (200 * sum(severity_score) + count(*)) // (2 * count(*)) / 100 AS avg_severity,
       (2000 * sum(arrest_flag) + count(*)) // (2 * count(*)) / 1000 AS arrest_rate
FROM {{ kept }}
GROUP BY district
ORDER BY crime_count DESC, district
