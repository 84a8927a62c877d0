-- The AUC comes from the rank sum of the positives, as in the Mann-Whitney test.
WITH ranked AS (
    SELECT model_run, severe,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank,
           avg(actual_target) OVER (PARTITION BY model_run ORDER BY predicted_probability DESC)
               AS hit_share
    FROM {{ scored }}
    WINDOW upwards AS (PARTITION BY model_run ORDER BY predicted_probability)
)
SELECT model_run,
       count(*) FILTER (severe) AS positives,
       count(*) FILTER (NOT severe) AS negatives,
       (avg(mean_rank) FILTER (severe) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
       avg(hit_share) FILTER (severe) AS average_precision
FROM ranked
GROUP BY model_run
