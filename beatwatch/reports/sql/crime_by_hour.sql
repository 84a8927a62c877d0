SELECT crime_hour,
       count(*) AS crime_count
FROM {{ kept }}
GROUP BY crime_hour
ORDER BY crime_hour
