WITH sides AS (
    SELECT *, true AS is_strict FROM {{ incidents | strictly_timed | cleaned }}
    UNION ALL
    SELECT *, false FROM {{ incidents | leniently_timed | cleaned }}
),
memberships AS (
    SELECT unnest(['crime_by_type', 'crime_by_hour', 'crime_by_district', 'crime_by_time_bucket',
                   'crime_hotspots']) AS table_name,
           unnest([primary_type, crime_hour::VARCHAR, district::VARCHAR, time_bucket,
                   community_area::VARCHAR]) AS group_value,
           is_strict
    FROM sides
)
SELECT table_name, group_value,
       count(*) FILTER (is_strict) AS strict_count,
       count(*) FILTER (NOT is_strict) AS lenient_count,
       strict_count = lenient_count AS agrees
FROM memberships
WHERE group_value IS NOT NULL OR table_name <> 'crime_hotspots'
GROUP BY table_name, group_value
