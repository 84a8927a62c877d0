-- The usable incidents whose coordinates exist.
SELECT * FROM {{ kept }} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
