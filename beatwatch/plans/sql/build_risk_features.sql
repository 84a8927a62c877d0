SELECT * EXCLUDE (risk_points), risk_points / 1000 AS risk_score FROM {{ kept | with_risk }}
