WITH seen AS (
    SELECT *, true AS is_model_input FROM {{ kept | feature_values }}
    UNION ALL
    SELECT unnest(['primary_type', 'description', 'severity_score', 'risk_score']),
           unnest([primary_type, description, severity_score::VARCHAR, risk_points::VARCHAR]),
           high_severity_target, false
    FROM {{ kept | with_risk }}
),
per_value AS (
    SELECT feature, is_model_input, count(*) AS n, sum(high_severity_target) AS severe
    FROM seen GROUP BY feature, is_model_input, value
)
SELECT feature AS column_name, is_model_input,
       count(*) AS value_count,
       count(*) FILTER (severe NOT IN (0, n)) AS mixed_values,
       sum(greatest(severe, n - severe)) / sum(n) AS purity,
       mixed_values = 0 AS determines_target
FROM per_value
GROUP BY feature, is_model_input
