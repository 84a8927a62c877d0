SELECT model_run,
       least(floor(predicted_probability * 10), 9)::INT AS band,
       count(*) AS row_count,
       avg(predicted_probability) AS mean_probability,
       avg(actual_target) AS observed_rate,
       avg((predicted_probability - actual_target) ** 2) AS squared_error
FROM {{ scored }}
GROUP BY ALL
