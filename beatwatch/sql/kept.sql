-- The usable incidents.
SELECT * FROM {{ incidents | strictly_timed | cleaned | flagged }}
