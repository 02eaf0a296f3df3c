-- The hold-out rows that have both a delay and a prediction.
SELECT *, arr_delay - predicted_delay AS error FROM holdout_scores WHERE NOT isnan(arr_delay - predicted_delay)
