WITH good AS (SELECT file_id, count(*) AS n FROM {{ loaded }} GROUP BY file_id)
SELECT file_id,
       status,
       CASE WHEN status = 'bad_header' THEN coalesce(array_to_string(
           list_sort([name FOR name IN required IF NOT list_contains(header, name)]), ','), '')
       END AS missing_columns,
       coalesce(n, 0) AS good_records,
       if(status = 'ok', len(records) - good_records, 0) AS bad_records
FROM {{ raw_files | csv_files }} LEFT JOIN good USING (file_id)
