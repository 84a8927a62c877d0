-- The records of the accepted dumps that have a readable id.
WITH judged AS (
    SELECT *, regexp_extract(value, '^(-?\d+)(\.0+)?$', 1) AS digits,
           CASE WHEN column_name IN ('id', 'district', 'community_area')
                    THEN try_cast(digits AS BIGINT)::VARCHAR
                WHEN column_name IN ('beat', 'ward', 'year') THEN try_cast(digits AS INT)::VARCHAR
                WHEN column_name NOT IN ('latitude', 'longitude') THEN value
                WHEN regexp_full_match(value, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
                 AND isfinite(try_cast(value AS DOUBLE)) THEN value END AS readable
    FROM {{ dump_files | csv_files | csv_values }}
),
records AS (
    SELECT file_id, map(list(column_name), list(readable)) AS field,
           (count(value) - count(readable))::INT AS unreadable_count
    FROM judged
    GROUP BY file_id, number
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
       field['latitude']::DOUBLE AS latitude,
       field['longitude']::DOUBLE AS longitude,
       unreadable_count
FROM records
WHERE field['id'] IS NOT NULL
