SELECT model_run, threshold_percent,
       count(*) FILTER (predicted_probability > threshold_percent / 100) AS alert_count,
       count(*) FILTER (predicted_probability > threshold_percent / 100 AND severe) AS true_alerts,
       if(true_alerts > 0, true_alerts / alert_count, 0) AS "precision",
       if(true_alerts > 0, true_alerts / sum(actual_target), 0) AS recall,
       if(true_alerts > 0, 2 / (1 / "precision" + 1 / recall), 0) AS f1
FROM (SELECT *, unnest(range(101))::INT AS threshold_percent FROM {{ scored }})
GROUP BY model_run, threshold_percent
