WITH cells AS (
    SELECT cells_per_degree,
           floor(latitude * cells_per_degree)::INT AS cell_row,
           floor(longitude * cells_per_degree)::INT AS cell_col,
           count(*) AS crime_count,
           sum(high_severity_target)::BIGINT AS severe_count
    FROM (SELECT *, unnest([50, 200, 1000]) AS cells_per_degree FROM {{ on_globe }})
    GROUP BY ALL
)
SELECT own.*, sum(other.crime_count)::BIGINT AS nearby_count
FROM cells own
JOIN (SELECT *, cell_row + unnest([-1, 0, 1]) AS reaches FROM cells) other
  ON other.cells_per_degree = own.cells_per_degree AND other.reaches = own.cell_row
 AND abs(other.cell_col - own.cell_col) <= 1
GROUP BY ALL
