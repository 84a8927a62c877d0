SELECT time_bucket,
       count(*) AS crime_count
FROM {{ kept }}
GROUP BY time_bucket
ORDER BY crime_count DESC, time_bucket
