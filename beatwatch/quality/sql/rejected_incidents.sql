SELECT id, date, primary_type,
       concat_ws(',',
           if(date IS NULL, 'date_missing', if(date_ts IS NULL, 'date_unreadable', NULL)),
           if(primary_type IS NULL, 'type_missing', NULL),
           if(isfinite(latitude), NULL, 'latitude_missing'),
           if(isfinite(longitude), NULL, 'longitude_missing')) AS reasons
FROM {{ incidents | strictly_timed }}
WHERE reasons <> ''
