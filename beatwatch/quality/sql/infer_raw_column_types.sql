WITH filled AS (
    SELECT *, value AS date FROM {{ raw_files | csv_files | csv_values }} WHERE value IS NOT NULL
),
typed AS (
    SELECT file_id, column_name, count(*) AS n,
           CASE WHEN bool_and(regexp_full_match(value, '-?\d+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(lower(value), '-?\d+(\.\d+)?|nan')) THEN 'double'
                WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(date_ts IS NOT NULL) THEN 'timestamp'
                ELSE 'string' END AS kind
    FROM {{ filled | strictly_timed }}
    GROUP BY file_id, column_name
),
expected AS (
    SELECT file_id, unnest(required) AS column_name
    FROM {{ raw_files | csv_files }} WHERE status = 'ok'
)
SELECT column_name,
       coalesce(kind, 'empty') AS inferred_type,
       count(*) AS file_count,
       coalesce(sum(n), 0)::BIGINT AS value_count
FROM expected LEFT JOIN typed USING (file_id, column_name)
GROUP BY ALL
