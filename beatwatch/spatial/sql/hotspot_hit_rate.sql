WITH ends AS (
    SELECT date_ts::DATE AS day
    FROM {{ on_globe }}
    GROUP BY day
    QUALIFY 100 * sum(count(*)) OVER (ORDER BY day) >= 99 * sum(count(*)) OVER ()
        AND coalesce(lead(day) OVER (ORDER BY day) - day > 7, true)
),
marked AS (
    SELECT floor(latitude * 500) AS cell_row, floor(longitude * 500) AS cell_col,
           (SELECT min(day) FROM ends) - date_ts::DATE AS age
    FROM {{ on_globe }}
),
cells AS (
    SELECT count(*) FILTER (age >= 90) AS earlier,
           count(*) FILTER (age BETWEEN 0 AND 89) AS recent,
           sum(recent) OVER ()::BIGINT AS recent_count
    FROM marked GROUP BY cell_row, cell_col
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY earlier DESC) AS place, count(*) OVER () AS all_cells
    FROM cells WHERE earlier > 0
)
SELECT "percent",
       min(earlier) AS least_count,
       count(*) AS hotspot_cells,
       sum(recent)::BIGINT AS hits,
       recent_count,
       hits / recent_count AS hit_rate,
       hit_rate / (hotspot_cells / all_cells) AS lift,
       (SELECT min(day) - 89 FROM ends) AS window_start,
       (SELECT min(day) FROM ends) AS window_end,
       (SELECT count(*) FROM marked WHERE age < 0) AS later_count
FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS "percent" FROM ranked)
WHERE place <= ceil(all_cells * "percent" / 100)
GROUP BY "percent", recent_count, all_cells
