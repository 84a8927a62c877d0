SELECT community_area, area_name, residents,
       count(id) AS crime_count,
       count(*) FILTER (high_severity_target = 1) AS severe_count,
       if(residents > 0, 1000 * count(id) / residents, NULL) AS rate_per_1000
FROM community_areas FULL JOIN {{ kept }} USING (community_area)
WHERE community_area IS NOT NULL
GROUP BY community_area, area_name, residents
