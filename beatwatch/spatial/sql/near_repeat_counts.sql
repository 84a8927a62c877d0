WITH placed AS MATERIALIZED {{ placed }}
SELECT own.id, own.date_ts,
       count(other.number) AS near_repeat_count,
       min(own.day - other.day)::INT AS days_since_last
FROM placed own
LEFT JOIN (SELECT *, cell_row + unnest([-1, 0, 1]) AS reaches FROM placed) other
  ON other.primary_type = own.primary_type AND other.reaches = own.cell_row
 AND abs(other.cell_col - own.cell_col) <= 1 AND own.day - other.day BETWEEN 1 AND 14
GROUP BY own.number, own.id, own.date_ts
