-- The stored predictions that can be judged, with their decision.
SELECT *, predicted_probability > 0.3::DOUBLE AS alert, actual_target = 1 AS severe
FROM score_history
WHERE actual_target IN (0, 1) AND isfinite(predicted_probability)
  AND predicted_probability BETWEEN 0 AND 1
