SELECT * REPLACE (
    strftime(date, '%Y-%m-%dT%H:%M:%S.%g') AS date,
    nullif(primary_type, '') AS primary_type,
    nullif(description, '') AS description,
    nullif(location_description, '') AS location_description,
    arrest::VARCHAR AS arrest,
    domestic::VARCHAR AS domestic)
FROM {{ recent_located }}
