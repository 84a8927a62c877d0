-- One row for each of the model's ten inputs of each flagged row, with the value as text.
SELECT unnest(['district', 'community_area', 'crime_hour', 'crime_month', 'crime_dayofweek',
               'time_bucket', 'arrest_flag', 'domestic_flag', 'is_weekend', 'high_risk_time'])
           AS feature,
       unnest([district::VARCHAR, community_area::VARCHAR, crime_hour::VARCHAR,
               crime_month::VARCHAR, crime_dayofweek::VARCHAR, time_bucket, arrest_flag::VARCHAR,
               domestic_flag::VARCHAR, is_weekend::VARCHAR, high_risk_time::VARCHAR]) AS value,
       high_severity_target
FROM $input
