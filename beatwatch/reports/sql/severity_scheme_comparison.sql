WITH under_each AS (
    SELECT district, primary_type, severity_score,
           unnest((SELECT list(DISTINCT scheme) FROM severity_schemes)) AS scheme
    FROM {{ kept }}
),
tiered AS (
    SELECT *,
           (SELECT coalesce(max(s.tier), 1) FROM severity_schemes s
            WHERE s.scheme = u.scheme AND s.primary_type = u.primary_type AND s.tier IN (1, 2, 3))
               AS tier
    FROM under_each u
)
SELECT scheme, district,
       count(*) AS crime_count,
       (200 * sum(tier) + count(*)) // (2 * count(*)) / 100 AS avg_severity,
       (2000 * count_if(tier >= 2) + count(*)) // (2 * count(*)) / 1000 AS high_severity_rate,
       count(*) FILTER (tier <> severity_score) AS changed_rows
FROM tiered
GROUP BY scheme, district
