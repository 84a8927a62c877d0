WITH week AS (
    SELECT (range // 24 + 1)::INT AS crime_dayofweek, (range % 24)::INT AS crime_hour
    FROM range(168)
)
SELECT crime_dayofweek, crime_hour,
       count(id) AS crime_count,
       count(*) FILTER (high_severity_target = 1) AS severe_count,
       (2000 * sum(high_severity_target) + count(id)) // (2 * count(id)) / 1000 AS high_severity_rate
FROM week LEFT JOIN {{ kept }} USING (crime_dayofweek, crime_hour)
GROUP BY crime_dayofweek, crime_hour
