SELECT * REPLACE ((dayofweek(date_ts) + 1)::INT AS crime_dayofweek)
FROM {{ incidents | strictly_timed | cleaned }}
