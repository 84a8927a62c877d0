WITH gaps AS (
    SELECT beat, id, date_ts,
           date_ts > lag(date_ts) OVER (PARTITION BY beat ORDER BY date_ts) + INTERVAL 60 MINUTES
               AS opens
    FROM {{ deliveries }}
    WHERE beat IS NOT NULL
)
SELECT beat,
       min(date_ts) AS burst_start,
       max(date_ts) AS burst_end,
       count(*) AS delivery_count,
       count(DISTINCT id) AS incident_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY beat ORDER BY date_ts) AS burst FROM gaps)
GROUP BY beat, burst
