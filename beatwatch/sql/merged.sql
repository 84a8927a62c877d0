-- The raw table after the whole feed.
SELECT * FROM incidents WHERE id NOT IN (SELECT id FROM incident_feed)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, updated_on, withdrawn)
FROM {{ winners }}
WHERE withdrawn IS NOT TRUE
