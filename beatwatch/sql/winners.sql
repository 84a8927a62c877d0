-- The winning delivery of each id.
SELECT DISTINCT ON (id) *
FROM incident_feed
ORDER BY id, updated_on DESC NULLS LAST, delivery_id DESC
