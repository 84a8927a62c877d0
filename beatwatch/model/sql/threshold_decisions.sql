SELECT *,
       (predicted_probability > 0.3::DOUBLE)::INT AS predicted_target,
       CASE WHEN actual_target IN (0, 1)
            THEN (actual_target = predicted_target) || ['_negative', '_positive'][predicted_target + 1]
       END AS outcome
FROM score_history
WHERE isfinite(predicted_probability) AND predicted_probability BETWEEN 0 AND 1
