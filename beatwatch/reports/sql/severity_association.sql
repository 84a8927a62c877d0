WITH factors AS (
    SELECT unnest(['crime_hour', 'crime_dayofweek', 'crime_month', 'district', 'community_area'])
        AS feature
),
cells AS (
    SELECT feature, value, unnest([0, 1]) AS class,
           unnest([count(*) - sum(high_severity_target), sum(high_severity_target)]) AS observed
    FROM {{ kept | feature_values }}
    WHERE value IS NOT NULL
    GROUP BY feature, value
),
compared AS (
    SELECT *,
           sum(observed) OVER (PARTITION BY feature, value)
               * sum(observed) OVER (PARTITION BY feature, class)
               / sum(observed) OVER (PARTITION BY feature) AS expected
    FROM cells
)
SELECT feature AS factor,
       coalesce(sum(observed), 0)::BIGINT AS row_count,
       count(DISTINCT value)::INT AS level_count,
       sum(if(expected > 0, (observed - expected) ** 2 / expected, 0)) AS chi_square,
       if(row_count > 0, sqrt(chi_square / row_count), 0) AS strength
FROM factors LEFT JOIN compared USING (feature)
GROUP BY feature
