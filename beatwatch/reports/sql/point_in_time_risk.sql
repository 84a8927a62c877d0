SELECT id, date_ts,
       if(district IS NULL, 0, rank() OVER (PARTITION BY district ORDER BY date_ts) - 1)
           AS district_prior_count,
       if(community_area IS NULL, 0, rank() OVER (PARTITION BY community_area ORDER BY date_ts) - 1)
           AS community_prior_count,
       (500 * severity_score + 1000 * high_risk_time + district_prior_count + community_prior_count)
           / 1000 AS risk_score
FROM {{ kept }}
