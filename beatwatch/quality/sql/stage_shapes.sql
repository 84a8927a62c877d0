WITH sizes AS (
    SELECT (SELECT count(*) FROM source_records) AS source,
           count(*) AS raw,
           count(*) FILTER (date IS NOT NULL AND primary_type <> '') AS usable
    FROM {{ recent_located }}
)
SELECT unnest(['source', 'raw', 'cleaned', 'features', 'model_input']) AS stage,
       unnest([1, 2, 3, 4, 5]) AS stage_order,
       unnest([source, raw, usable, usable, usable]) AS row_count,
       unnest([17, 14, 24, 30, 11]) AS column_count,
       unnest([0, source - raw, raw - usable, 0, 0]) AS rows_dropped
FROM sizes
