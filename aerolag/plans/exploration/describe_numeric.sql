SELECT
    column_name,
    count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS maximum
FROM (SELECT column_name FROM (DESCRIBE flights) WHERE column_type = 'DOUBLE')
LEFT JOIN ${_flight_measures} USING (column_name)
GROUP BY column_name
