SELECT * EXCLUDE (
    received_at, updated_on, withdrawn, is_weekend, high_risk_time, high_severity_target)
FROM {{ deliveries }}
