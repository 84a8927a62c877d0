WITH numbers AS {{ fitted_numbers }},
categories AS {{ fitted_categories }}
SELECT delivery_id,
       (SELECT (crime_hour - mean_value) / scale FROM numbers WHERE feature = 'crime_hour')
           AS num_crime_hour,
       (SELECT (crime_month - mean_value) / scale FROM numbers WHERE feature = 'crime_month')
           AS num_crime_month,
       (SELECT (crime_dayofweek - mean_value) / scale FROM numbers WHERE feature = 'crime_dayofweek')
           AS num_crime_dayofweek,
       (SELECT (arrest_flag - mean_value) / scale FROM numbers WHERE feature = 'arrest_flag')
           AS num_arrest_flag,
       (SELECT (domestic_flag - mean_value) / scale FROM numbers WHERE feature = 'domestic_flag')
           AS num_domestic_flag,
       (SELECT (is_weekend - mean_value) / scale FROM numbers WHERE feature = 'is_weekend')
           AS num_is_weekend,
       (SELECT (high_risk_time - mean_value) / scale FROM numbers WHERE feature = 'high_risk_time')
           AS num_high_risk_time,
       (SELECT slot FROM categories WHERE feature = 'district'
        AND coalesce(category = district::VARCHAR, is_fill_value)) AS district_slot,
       (SELECT slot FROM categories WHERE feature = 'community_area'
        AND coalesce(category = community_area::VARCHAR, is_fill_value)) AS community_area_slot,
       (SELECT slot FROM categories WHERE feature = 'time_bucket'
        AND coalesce(category = time_bucket::VARCHAR, is_fill_value)) AS time_bucket_slot,
       (SELECT count(*) + 7 FROM categories)::INT AS vector_size
FROM {{ deliveries }}
