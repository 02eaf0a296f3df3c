-- One row with the outlier-free means that fill gaps.
SELECT
    avg(value) FILTER (column_name = 'arr_delay') AS arr_delay_fill,
    avg(value) FILTER (column_name = 'dep_delay') AS dep_delay_fill,
    avg(value) FILTER (column_name = 'air_time') AS air_time_fill,
    avg(value) FILTER (column_name = 'crs_elapsed_time') AS crs_elapsed_time_fill
FROM ${_flight_measures}
WHERE inside AND column_name IN ('arr_delay', 'dep_delay', 'air_time', 'crs_elapsed_time')
