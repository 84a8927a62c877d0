SELECT DISTINCT ON (model_run)
       model_run,
       predicted_probability AS cutoff,
       count(*) OVER above AS alert_count,
       sum(actual_target) OVER above / sum(actual_target) OVER run AS recall,
       avg(actual_target) OVER above AS "precision",
       alert_count / count(*) OVER run AS alert_rate
FROM {{ scored }}
WINDOW run AS (PARTITION BY model_run),
       above AS (PARTITION BY model_run ORDER BY predicted_probability DESC)
QUALIFY 100 * sum(actual_target) OVER above >= 95 * nullif(sum(actual_target) OVER run, 0)
ORDER BY model_run, cutoff DESC
