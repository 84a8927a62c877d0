WITH timed AS (SELECT *, date AS date_ts FROM source_records)
SELECT id, date_ts, crime_year, crime_month, crime_day, crime_hour, crime_dayofweek,
       time_bucket, arrest_flag, domestic_flag, severity_score
FROM {{ timed | cleaned }}
