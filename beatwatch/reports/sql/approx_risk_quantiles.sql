WITH sorted AS (
    SELECT primary_type, list_sort(list(risk_points)) AS points, count(*) AS crime_count
    FROM {{ kept | with_risk }}
    GROUP BY primary_type
)
SELECT primary_type, percent, crime_count,
       points[(crime_count * percent + 99) // 100] / 1000 AS risk_score
FROM (SELECT *, unnest([25, 50, 75, 90, 99]) AS percent FROM sorted)
