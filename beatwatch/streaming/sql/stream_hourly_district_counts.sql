SELECT date_trunc('hour', date_ts) AS hour_start,
       district,
       count(*) AS delivery_count,
       sum(high_severity_target)::BIGINT AS severe_count,
       count(*) FILTER (received_at > date_ts + INTERVAL 24 HOURS) AS late_count
FROM {{ deliveries }}
GROUP BY ALL
