WITH monthly AS (
    SELECT district, date_trunc('month', date_ts)::DATE AS month_start, count(*) AS n,
           (2 * sum(risk_points) + count(*)) // (2 * count(*)) / 1000 AS avg_risk_score
    FROM {{ kept | with_risk }}
    GROUP BY ALL
),
spans AS (
    SELECT DISTINCT district, min(month_start) OVER () AS since, max(month_start) OVER () AS until
    FROM monthly
),
calendar AS (
    SELECT district, unnest(generate_series(since, until, INTERVAL 1 MONTH))::DATE AS month_start
    FROM spans WHERE district IS NOT NULL
)
SELECT district, month_start, coalesce(n, 0) AS crime_count, avg_risk_score,
       crime_count - lag(coalesce(n, 0), 1) OVER timeline AS change_on_month,
       crime_count - lag(coalesce(n, 0), 12) OVER timeline AS change_on_year
FROM calendar LEFT JOIN monthly USING (district, month_start)
WINDOW timeline AS (PARTITION BY district ORDER BY month_start)
