-- Cleaned rows with their three flags.
SELECT *,
       (crime_dayofweek IN (5, 6))::INT AS is_weekend,
       (crime_hour NOT BETWEEN 5 AND 19)::INT AS high_risk_time,
       (severity_score > 1)::INT AS high_severity_target
FROM $input
