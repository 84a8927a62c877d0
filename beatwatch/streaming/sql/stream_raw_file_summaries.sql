SELECT primary_type, time_bucket, count(*) AS crime_count, sum(arrest_flag)::BIGINT AS arrest_count
FROM {{ loaded | strictly_timed | cleaned }}
GROUP BY ALL
