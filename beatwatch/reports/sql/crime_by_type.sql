SELECT primary_type,
       count(*) AS crime_count
FROM {{ kept }}
GROUP BY primary_type
ORDER BY crime_count DESC, primary_type
