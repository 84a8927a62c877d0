SELECT city, id, date_ts, primary_type, location_description, district, community_area,
       latitude, longitude, arrest_flag, time_bucket, severity_score
FROM {{ city_reports | cleaned }}
