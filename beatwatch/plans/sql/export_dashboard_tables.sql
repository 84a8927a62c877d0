SELECT CASE grouping(district, crime_hour, primary_type)
           WHEN 3 THEN 'district' WHEN 5 THEN 'hour' WHEN 6 THEN 'type' ELSE 'main'
       END AS table_name,
       coalesce(district::VARCHAR, crime_hour::VARCHAR, primary_type) AS group_value,
       count(*) AS row_count,
       (2 * sum(risk_points) + count(*)) // (2 * count(*)) / 1000 AS avg_risk_score,
       (2000 * sum(high_severity_target) + count(*)) // (2 * count(*)) / 1000 AS high_severity_rate,
       if(grouping(district) = 0, (2000 * sum(arrest_flag) + count(*)) // (2 * count(*)) / 1000, NULL)
           AS avg_arrest_rate,
       if(grouping(district) = 0, (2000 * sum(domestic_flag) + count(*)) // (2 * count(*)) / 1000, NULL)
           AS avg_domestic_rate
FROM {{ kept | with_risk }}
GROUP BY GROUPING SETS (district, crime_hour, primary_type, ())
UNION ALL BY NAME
SELECT 'predictions' AS table_name, count(*) AS row_count FROM score_history
