SELECT
    column_a AS column_name, pair_count, correlation, abs(correlation) AS strength,
    (row_number() OVER (ORDER BY round(abs(correlation), 6) DESC NULLS LAST, column_a))::INT AS place
FROM ${_feature_correlations}
WHERE column_b = 'arr_delay'
