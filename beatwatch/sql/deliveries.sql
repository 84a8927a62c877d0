-- The usable deliveries, each once.
SELECT DISTINCT *
FROM {{ incident_feed | strictly_timed | cleaned | flagged }}
WHERE withdrawn IS NOT TRUE
