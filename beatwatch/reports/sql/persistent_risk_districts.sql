WITH RECURSIVE scored AS (
    SELECT district, crime_year * 12 + crime_month AS month,
           500 * severity_score + 1000 * high_risk_time
               + count(district) OVER (PARTITION BY crime_year, crime_month, district)
               + count(community_area) OVER (PARTITION BY crime_year, crime_month, community_area)
               AS risk_points
    FROM {{ kept }}
),
ranked AS (
    SELECT district, month,
           (2 * sum(risk_points) + count(*)) // (2 * count(*)) / 1000 AS avg_risk_score,
           rank() OVER (PARTITION BY month ORDER BY avg_risk_score DESC) AS place
    FROM scored WHERE district IS NOT NULL GROUP BY district, month
),
streaks AS (
    SELECT district, month, 1 AS months FROM ranked WHERE place <= 5
    UNION ALL
    SELECT r.district, r.month, s.months + 1
    FROM streaks s JOIN ranked r ON r.district = s.district AND r.month = s.month + 1
    WHERE place <= 5
)
SELECT district,
       count(*)::INT AS months_ranked,
       min(place)::INT AS best_rank,
       count(*) FILTER (place <= 5)::INT AS months_in_top,
       (SELECT coalesce(max(months), 0) FROM streaks WHERE streaks.district = ranked.district)
           AS longest_streak
FROM ranked
GROUP BY district
