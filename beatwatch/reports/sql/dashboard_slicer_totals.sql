SELECT concat_ws(',',
           if(grouping(crime_year) = 0, 'crime_year', NULL),
           if(grouping(district) = 0, 'district', NULL),
           if(grouping(primary_type) = 0, 'primary_type', NULL),
           if(grouping(time_bucket) = 0, 'time_bucket', NULL)) AS sliced_by,
       crime_year, district, primary_type, time_bucket,
       count(*) AS crime_count,
       (2 * sum(risk_points) + count(*)) // (2 * count(*)) / 1000 AS avg_risk_score,
       (2000 * sum(high_severity_target) + count(*)) // (2 * count(*)) / 1000 AS high_severity_rate
FROM {{ kept | with_risk }}
GROUP BY CUBE (crime_year, district, primary_type, time_bucket)
HAVING count(*) > 0
