WITH runs AS (
    SELECT model_run, avg(alert::INT) FILTER (NOT severe) AS overall FROM {{ scored }} GROUP BY ALL
)
SELECT model_run, district,
       count(*) AS row_count,
       avg(alert::INT) AS alert_rate,
       avg((NOT alert)::INT) FILTER (severe) AS miss_rate,
       avg(alert::INT) FILTER (NOT severe) AS false_alarm_rate,
       false_alarm_rate / nullif(overall, 0) AS false_alarm_ratio
FROM {{ scored }} JOIN runs USING (model_run)
GROUP BY model_run, district, overall
