-- What ingestion takes from the publisher's table.
SELECT id, date, primary_type, description, location_description, arrest, domestic,
       beat, district, ward, community_area, year, latitude, longitude
FROM source_records
WHERE year >= 2023 AND isfinite(latitude) AND isfinite(longitude)
