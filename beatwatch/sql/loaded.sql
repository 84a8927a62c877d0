-- The good records of the accepted downloads.
WITH records AS (
    SELECT file_id, map(list(column_name), list(value)) AS field
    FROM {{ raw_files | csv_files | csv_values }}
    GROUP BY file_id, number
    HAVING bool_and(CASE
        WHEN value IS NULL THEN column_name <> 'id'
        WHEN column_name IN ('id', 'district', 'community_area')
            THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN column_name IN ('beat', 'ward', 'year')
            THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS INT) IS NOT NULL
        WHEN column_name IN ('latitude', 'longitude') AND lower(value) <> 'nan'
            THEN regexp_full_match(value, '-?\d+(\.\d+)?')
             AND isfinite(try_cast(value AS DOUBLE)) IS TRUE
        ELSE true END)
)
SELECT file_id,
       field['id']::BIGINT AS id,
       field['date'] AS date,
       field['primary_type'] AS primary_type,
       field['description'] AS description,
       field['location_description'] AS location_description,
       field['arrest'] AS arrest,
       field['domestic'] AS domestic,
       field['beat']::INT AS beat,
       field['district']::BIGINT AS district,
       field['ward']::INT AS ward,
       field['community_area']::BIGINT AS community_area,
       field['year']::INT AS year,
       nullif(lower(field['latitude']), 'nan')::DOUBLE AS latitude,
       nullif(lower(field['longitude']), 'nan')::DOUBLE AS longitude
FROM records
