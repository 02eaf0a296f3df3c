SELECT
    column_name, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (value <= lower_fence) AS low_count,
    count(*) FILTER (inside) AS inside_count,
    count(*) FILTER (value > lower_fence AND value >= upper_fence) AS high_count
FROM unnest(['arr_delay', 'dep_delay', 'taxi_out', 'taxi_in', 'air_time', 'crs_elapsed_time', 'flights'])
    AS wanted(column_name)
LEFT JOIN ${_flight_measures} USING (column_name)
GROUP BY ALL
