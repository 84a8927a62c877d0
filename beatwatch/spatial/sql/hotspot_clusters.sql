WITH RECURSIVE dense AS (
    SELECT [floor(latitude * 500)::INT, floor(longitude * 500)::INT] AS cell,
           count(*) AS crime_count
    FROM {{ on_globe }}
    GROUP BY cell
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
),
links AS (
    SELECT a.cell, b.cell AS other
    FROM dense a JOIN dense b
      ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
reach AS (
    SELECT cell, cell AS origin FROM dense
    UNION
    SELECT other, origin FROM reach JOIN links USING (cell) WHERE origin < other
),
labels AS (SELECT cell, min(origin) AS origin FROM reach GROUP BY cell)
SELECT cell[1] AS cell_row, cell[2] AS cell_col, crime_count,
       origin[1] AS cluster_row, origin[2] AS cluster_col,
       count(*) OVER (PARTITION BY origin) AS cluster_cells,
       sum(crime_count) OVER (PARTITION BY origin)::BIGINT AS cluster_crime_count
FROM dense JOIN labels USING (cell)
