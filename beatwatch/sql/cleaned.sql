-- The usable rows of a timed input, with the derived columns.
SELECT *,
       year(date_ts)::INT AS crime_year,
       month(date_ts)::INT AS crime_month,
       day(date_ts)::INT AS crime_day,
       hour(date_ts)::INT AS crime_hour,
       isodow(date_ts)::INT AS crime_dayofweek,
       ['Late Night', 'Morning', 'Afternoon', 'Evening'][hour(date_ts) // 6 + 1] AS time_bucket,
       coalesce(arrest::VARCHAR IN ('true', 'True'), false)::INT AS arrest_flag,
       coalesce(domestic::VARCHAR IN ('true', 'True'), false)::INT AS domestic_flag,
       CASE WHEN primary_type IN ('HOMICIDE', 'CRIMINAL SEXUAL ASSAULT', 'ROBBERY') THEN 3
            WHEN primary_type IN ('AGGRAVATED ASSAULT', 'BURGLARY', 'MOTOR VEHICLE THEFT') THEN 2
            ELSE 1 END AS severity_score
FROM $input
WHERE date_ts IS NOT NULL AND primary_type IS NOT NULL
  AND isfinite(latitude) AND isfinite(longitude)
