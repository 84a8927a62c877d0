-- The incidents of all four cities, with their times and offences translated.
WITH offences AS (
    SELECT city, code, min(primary_type) AS primary_type FROM offence_codes GROUP BY city, code
),
coded AS (
    SELECT 'north' AS city, report_no AS id, code, premises AS location_description,
           CASE WHEN occurred_hhmm BETWEEN 0 AND 2359 AND occurred_hhmm % 100 < 60
                 AND year(occurred_on) BETWEEN 1 AND 9999
                THEN occurred_on + to_minutes(occurred_hhmm // 100 * 60 + occurred_hhmm % 100)
           END AS date_ts,
           (outcome = 'ARREST')::VARCHAR AS arrest, precinct AS district,
           neighbourhood AS community_area, "position".lat AS latitude, "position".lon AS longitude
    FROM north_reports
    UNION ALL
    SELECT 'south', case_id, charge.code, setting,
           CASE WHEN occurred_ms BETWEEN epoch_ms(TIMESTAMP '0001-01-01 03:00:00')
                                     AND epoch_ms(TIMESTAMP '10000-01-01 02:59:59.999')
                THEN epoch_ms(occurred_ms) - INTERVAL 3 HOURS END,
           charge.arrested::VARCHAR, sector, NULL, lat_e6 / 1000000, lon_e6 / 1000000
    FROM (SELECT *, unnest(charges) AS charge FROM south_cases)
)
SELECT 'central' AS city, * FROM {{ incidents | leniently_timed }}
UNION ALL BY NAME
SELECT 'west' AS city, * FROM {{ dumped | leniently_timed }}
UNION ALL BY NAME
SELECT * FROM coded LEFT JOIN offences USING (city, code)
