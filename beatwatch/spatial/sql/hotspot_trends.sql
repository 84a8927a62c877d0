WITH ranked AS (
    SELECT floor(latitude * 200)::INT AS cell_row, floor(longitude * 200)::INT AS cell_col,
           rank() OVER (ORDER BY date_ts::DATE)
               + (count(*) OVER (PARTITION BY date_ts::DATE) - 1) / 2 AS mid_rank,
           count(*) OVER () AS n
    FROM {{ on_globe }}
)
SELECT cell_row, cell_col,
       count(*) AS crime_count,
       (avg(mid_rank) - 0.5) / n AS lateness,
       (avg(mid_rank) - (n + 1) / 2)
           / nullif(sqrt(variance / crime_count * (n - crime_count) / nullif(n - 1, 0)), 0)
           AS z_score,
       CASE WHEN z_score > 3.09 THEN 'rising' WHEN z_score < -3.09 THEN 'falling'
            ELSE 'steady' END AS trend
FROM (SELECT *, var_pop(mid_rank) OVER () AS variance FROM ranked)
GROUP BY cell_row, cell_col, n, variance
