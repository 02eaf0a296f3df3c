SELECT
    run_name, count(error) AS row_count, total - count(error) AS skipped_count,
    avg(abs(error)) AS mae, avg(error ^ 2) AS mse, sqrt(mse) AS rmse,
    if(min(arr_delay) < max(arr_delay), 1 - avg(error ^ 2) / var_pop(arr_delay), NULL) AS r2
FROM (SELECT run_name, count(*) AS total FROM holdout_scores GROUP BY run_name)
LEFT JOIN ${_scored_delays} USING (run_name)
GROUP BY run_name, total
