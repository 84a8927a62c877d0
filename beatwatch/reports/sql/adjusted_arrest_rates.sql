WITH rated AS (
    SELECT district, arrest_flag, avg(arrest_flag) OVER (PARTITION BY primary_type) AS usual
    FROM {{ kept }}
)
SELECT district,
       count(*) AS crime_count,
       avg(arrest_flag) AS arrest_rate,
       avg(usual) AS expected_rate,
       arrest_rate / nullif(expected_rate, 0) AS arrest_ratio
FROM rated
GROUP BY district
