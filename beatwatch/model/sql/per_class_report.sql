WITH classes AS (
    SELECT model_run, class::VARCHAR AS label,
           coalesce(avg((actual_target = class)::INT) FILTER (alert::INT = class), 0) AS p,
           coalesce(avg((alert::INT = class)::INT) FILTER (actual_target = class), 0) AS recall,
           if(p > 0, 2 * p * recall / (p + recall), 0) AS f1,
           count(*) FILTER (actual_target = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM {{ scored }})
    GROUP BY model_run, class
)
SELECT * RENAME (p AS "precision") FROM classes
UNION ALL
SELECT model_run, 'macro avg', avg(p), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_run
UNION ALL
SELECT model_run, 'weighted avg', weighted_avg(p, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_run
