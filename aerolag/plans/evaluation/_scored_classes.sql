-- The hold-out rows that have a probability.
SELECT run_name, mkt_carrier, late_probability, (if(isnan(arr_delay), NULL, arr_delay) > 0) IS true AS late
FROM holdout_scores
WHERE NOT isnan(late_probability)
