-- The dumps, as downloads that succeeded.
SELECT *, 200 AS http_status FROM west_dumps
