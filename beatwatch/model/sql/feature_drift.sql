WITH features AS (
    SELECT unnest(['district', 'community_area', 'crime_hour', 'crime_month', 'crime_dayofweek',
                   'time_bucket', 'arrest_flag', 'domestic_flag', 'is_weekend', 'high_risk_time'])
        AS feature
),
per_value AS (
    SELECT feature, count(*) FILTER (NOT recent) AS old_rows, count(*) FILTER (recent) AS new_rows,
           old_rows / nullif(sum(old_rows) OVER (PARTITION BY feature), 0) AS old_share,
           new_rows / nullif(sum(new_rows) OVER (PARTITION BY feature), 0) AS new_share
    FROM (SELECT *, false AS recent FROM {{ kept | feature_values }}
          UNION ALL
          SELECT *, true FROM {{ deliveries | feature_values }})
    GROUP BY feature, value
)
SELECT feature,
       sum(abs(old_share - new_share)) / 2 AS distance,
       count(*) FILTER (old_rows = 0) AS unseen_values,
       sum(if(old_rows = 0, new_rows, 0))::BIGINT AS unseen_rows
FROM features LEFT JOIN per_value USING (feature)
GROUP BY feature
