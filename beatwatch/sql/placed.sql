-- Incidents on the globe, numbered, with their day and their cell of a thousandth of a degree.
SELECT row_number() OVER () AS number, id, date_ts, primary_type, date_ts::DATE AS day,
       floor(latitude * 1000)::INT AS cell_row, floor(longitude * 1000)::INT AS cell_col
FROM {{ on_globe }}
