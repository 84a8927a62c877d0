SELECT district,
       row_number() OVER (PARTITION BY district ORDER BY risk_points DESC, date_ts DESC, id)::INT
           AS position,
       id, date_ts, risk_points / 1000 AS risk_score
FROM {{ kept | with_risk }}
QUALIFY position <= 10
