SELECT * FROM ${_feature_correlations} WHERE column_a < column_b
