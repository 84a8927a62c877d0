SELECT model_run,
       count(*) FILTER (NOT severe AND NOT alert) AS tn,
       count(*) FILTER (NOT severe AND alert) AS fp,
       count(*) FILTER (severe AND NOT alert) AS fn,
       count(*) FILTER (severe AND alert) AS tp,
       (20000 * (tn + tp) + count(*)) // (2 * count(*)) / 10000 AS accuracy,
       if(tp = 0, 0, (40000 * tp + (2 * tp + fp + fn)) // (2 * (2 * tp + fp + fn)) / 10000) AS f1,
       min(predicted_probability) AS min_probability,
       max(predicted_probability) AS max_probability
FROM {{ scored }}
GROUP BY model_run
