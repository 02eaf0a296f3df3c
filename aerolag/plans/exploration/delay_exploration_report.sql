WITH measures AS ${_flight_measures}, stages AS (
    SELECT flight_id, column_name, 'raw' AS stage, value FROM measures
    UNION ALL
    SELECT flight_id, column_name, 'inliers', value FROM measures WHERE inside
    UNION ALL
    SELECT flight_id, column_name, 'filled', coalesce(value, avg(value) FILTER (inside) OVER (PARTITION BY column_name))
    FROM measures
)
SELECT
    column_name, stage, count(flight_id) AS row_count, count(flight_id) - count(value) AS null_count,
    count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS maximum
FROM (
    SELECT column_name, unnest(['raw', 'inliers', 'filled']) AS stage
    FROM (VALUES ('arr_delay'), ('crs_elapsed_time')) AS wanted(column_name)
)
LEFT JOIN stages USING (column_name, stage)
GROUP BY column_name, stage
