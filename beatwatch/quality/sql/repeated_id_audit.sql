-- Wrapped in a list, null counts as a value of its own.
SELECT id,
       count(*) AS row_count,
       count(DISTINCT incidents) AS version_count,
       concat_ws(',',
           if(count(DISTINCT [arrest]) > 1, 'arrest', NULL),
           if(count(DISTINCT [beat]) > 1, 'beat', NULL),
           if(count(DISTINCT [community_area]) > 1, 'community_area', NULL),
           if(count(DISTINCT [date]) > 1, 'date', NULL),
           if(count(DISTINCT [description]) > 1, 'description', NULL),
           if(count(DISTINCT [district]) > 1, 'district', NULL),
           if(count(DISTINCT [domestic]) > 1, 'domestic', NULL),
           if(count(DISTINCT [latitude]) > 1, 'latitude', NULL),
           if(count(DISTINCT [location_description]) > 1, 'location_description', NULL),
           if(count(DISTINCT [longitude]) > 1, 'longitude', NULL),
           if(count(DISTINCT [primary_type]) > 1, 'primary_type', NULL),
           if(count(DISTINCT [ward]) > 1, 'ward', NULL),
           if(count(DISTINCT [year]) > 1, 'year', NULL)) AS differing_columns
FROM incidents
GROUP BY id
HAVING count(*) > 1
