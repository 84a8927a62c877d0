SELECT high_severity_target,
       count(*) AS row_count,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM {{ kept }}
GROUP BY high_severity_target
