WITH delivered AS (
    SELECT DISTINCT id, delivery_id, updated_on, coalesce(withdrawn, false) AS is_withdrawn,
           MAP {'arrest': arrest, 'beat': beat::VARCHAR, 'community_area': community_area::VARCHAR,
                'date': date, 'description': description, 'district': district::VARCHAR,
                'domestic': domestic, 'latitude': nullif(latitude + 0, 'NaN')::VARCHAR,
                'location_description': location_description,
                'longitude': nullif(longitude + 0, 'NaN')::VARCHAR, 'primary_type': primary_type,
                'ward': ward::VARCHAR, 'withdrawn': is_withdrawn::VARCHAR, 'year': year::VARCHAR}
               AS content
    FROM incident_feed
),
paired AS (
    SELECT *, lag(content) OVER (PARTITION BY id ORDER BY updated_on NULLS FIRST, delivery_id)
               AS earlier
    FROM delivered
),
compared AS (
    SELECT *, [name FOR name IN map_keys(content)
               IF content[name] IS DISTINCT FROM earlier[name]] AS changed
    FROM paired
)
SELECT id, (row_number() OVER history)::INT AS version, delivery_id, is_withdrawn,
       updated_on AS valid_from,
       lead(updated_on) OVER history AS valid_to,
       lead(delivery_id) OVER history IS NULL AS is_current,
       if(earlier IS NULL, NULL, array_to_string(changed, ',')) AS changed_columns
FROM compared
WHERE len(changed) > 0
WINDOW history AS (PARTITION BY id ORDER BY updated_on NULLS FIRST, delivery_id)
