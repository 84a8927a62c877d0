-- Each download with its status and its records. A record is a list of values, or null if its
-- quoting is broken. The first record is the header.
WITH cut AS (
    SELECT file_id, http_status,
           ['id', 'date', 'primary_type', 'description', 'location_description', 'arrest',
            'domestic', 'beat', 'district', 'ward', 'community_area', 'year', 'latitude',
            'longitude'] AS required,
           regexp_replace(body, '^\x{FEFF}', '') AS text,
           regexp_extract_all(
               text, '("([^"]|"")*"?)?[^,\n]*(,("([^"]|"")*"?)?[^,\n]*)*\n?') AS lines,
           [regexp_replace(line, '\r?\n$', '') || ',' FOR line IN lines] AS closed,
           [CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)*')
                 THEN [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                       FOR field IN regexp_extract_all(line, '("([^"]|"")*"|[^",]*),', 1)]
            END FOR line IN closed IF line <> ','] AS records,
           coalesce(records[1], []) AS header
    FROM $input
)
SELECT file_id, required, header, records[2:] AS records,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN text IS NULL OR regexp_full_match(text, '[\r\n]*') THEN 'empty'
            WHEN list_sort([name FOR name IN header IF name IN required]) <> list_sort(required)
                THEN 'bad_header'
            ELSE 'ok' END AS status
FROM cut
