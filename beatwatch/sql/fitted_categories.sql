-- The categories of each categorical input, with their slots.
WITH seen AS (
    SELECT feature, value, count(*) AS n,
           list_position(['district', 'community_area', 'time_bucket'], feature) AS place,
           try_cast(value AS BIGINT) AS code
    FROM {{ kept | feature_values }}
    WHERE feature IN ('district', 'community_area', 'time_bucket')
    GROUP BY feature, value
),
gaps AS (SELECT feature, n AS nulls FROM seen WHERE value IS NULL)
SELECT feature,
       value AS category,
       row_number() OVER (PARTITION BY feature ORDER BY n DESC, code, value) = 1 AS is_fill_value,
       n + if(is_fill_value, coalesce(nulls, 0), 0) AS row_count,
       (row_number() OVER (ORDER BY place, code, value) + 6)::INT AS slot
FROM seen LEFT JOIN gaps USING (feature)
WHERE value IS NOT NULL
