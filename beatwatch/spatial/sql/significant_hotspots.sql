WITH cells AS (
    SELECT floor(latitude * 200)::INT AS cell_row, floor(longitude * 200)::INT AS cell_col,
           count(*) AS crime_count
    FROM {{ on_globe }}
    GROUP BY cell_row, cell_col
),
study_area AS (
    SELECT DISTINCT cell_row + down AS cell_row, cell_col + across AS cell_col
    FROM cells, range(-1, 2) AS downs(down), range(-1, 2) AS acrosses(across)
),
overall AS (
    SELECT count(*) AS n,
           avg(coalesce(crime_count, 0)) AS mean,
           stddev_pop(coalesce(crime_count, 0)) AS deviation
    FROM study_area LEFT JOIN cells USING (cell_row, cell_col)
)
SELECT own.cell_row, own.cell_col, own.crime_count,
       count(*)::INT AS occupied_nearby,
       sum(other.crime_count)::BIGINT AS nearby_count,
       (nearby_count - 9 * mean) / nullif(deviation * sqrt((9 * n - 81) / (n - 1)), 0) AS z_score,
       coalesce(z_score > 3.09, false) AS is_hotspot
FROM overall, cells own
JOIN (SELECT *, cell_row + unnest([-1, 0, 1]) AS reaches FROM cells) other
  ON other.reaches = own.cell_row AND abs(other.cell_col - own.cell_col) <= 1
GROUP BY own.cell_row, own.cell_col, own.crime_count, n, mean, deviation
