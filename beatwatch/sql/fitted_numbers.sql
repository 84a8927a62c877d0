-- The fill value and the scaling of each numeric input.
SELECT feature,
       median(value::DOUBLE) AS fill_value,
       avg(value::DOUBLE) AS mean_value,
       if(count(DISTINCT value) = 1, 1, stddev_pop(value::DOUBLE)) AS scale
FROM {{ kept | feature_values }}
WHERE feature NOT IN ('district', 'community_area', 'time_bucket')
GROUP BY feature
