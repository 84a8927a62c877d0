WITH RECURSIVE placed AS MATERIALIZED {{ placed }},
links AS MATERIALIZED (
    SELECT own.number, other.number AS linked
    FROM placed own
    JOIN (SELECT *, cell_row + unnest([-1, 0, 1]) AS reaches FROM placed) other
      ON other.primary_type = own.primary_type AND other.reaches = own.cell_row
     AND abs(other.cell_col - own.cell_col) <= 1 AND abs(own.day - other.day) <= 3
),
reach AS (
    SELECT number, number AS origin FROM placed
    UNION
    SELECT linked, origin FROM reach JOIN links USING (number) WHERE origin < linked
),
labels AS (SELECT number, min(origin) AS origin FROM reach GROUP BY number)
SELECT id, day AS crime_date,
       min(id) OVER series AS series_id,
       count(*) OVER series AS series_size,
       min(day) OVER series AS series_start,
       max(day) OVER series AS series_end
FROM placed JOIN labels USING (number)
WINDOW series AS (PARTITION BY origin)
