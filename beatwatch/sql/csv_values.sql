-- One row for each required column of each well-formed record of an accepted download.
WITH lines AS (
    SELECT file_id, required, header,
           unnest(records) AS record, generate_subscripts(records, 1) AS number
    FROM $input
    WHERE status = 'ok'
)
SELECT file_id, number, column_name, record[list_position(header, column_name)] AS value
FROM (SELECT *, unnest(required) AS column_name FROM lines WHERE len(record) = len(header))
