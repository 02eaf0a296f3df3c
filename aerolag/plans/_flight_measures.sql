-- One row per flight and measure, with the measure's exact quartiles and outlier fences.
SELECT *, value > lower_fence AND value < upper_fence AS inside
FROM (
    SELECT
        flight_id, column_name, value,
        quantile_cont(value, 0.25) OVER (PARTITION BY column_name) AS q1,
        quantile_cont(value, 0.75) OVER (PARTITION BY column_name) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM ${_flights} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        dep_delay, taxi_out, taxi_in, arr_delay, crs_elapsed_time, actual_elapsed_time, air_time, flights, distance,
        carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, total_add_gtime,
        longest_add_gtime
    ))
)
