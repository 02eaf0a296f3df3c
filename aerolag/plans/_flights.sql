-- The flights with null for NaN and with the date as a day count.
SELECT * REPLACE (
    if(isnan(dep_delay), NULL, dep_delay) AS dep_delay, if(isnan(taxi_out), NULL, taxi_out) AS taxi_out,
    if(isnan(taxi_in), NULL, taxi_in) AS taxi_in, if(isnan(arr_delay), NULL, arr_delay) AS arr_delay,
    if(isnan(crs_elapsed_time), NULL, crs_elapsed_time) AS crs_elapsed_time,
    if(isnan(actual_elapsed_time), NULL, actual_elapsed_time) AS actual_elapsed_time,
    if(isnan(air_time), NULL, air_time) AS air_time, if(isnan(flights), NULL, flights) AS flights,
    if(isnan(distance), NULL, distance) AS distance, if(isnan(carrier_delay), NULL, carrier_delay) AS carrier_delay,
    if(isnan(weather_delay), NULL, weather_delay) AS weather_delay,
    if(isnan(nas_delay), NULL, nas_delay) AS nas_delay,
    if(isnan(security_delay), NULL, security_delay) AS security_delay,
    if(isnan(late_aircraft_delay), NULL, late_aircraft_delay) AS late_aircraft_delay,
    if(isnan(total_add_gtime), NULL, total_add_gtime) AS total_add_gtime,
    if(isnan(longest_add_gtime), NULL, longest_add_gtime) AS longest_add_gtime
), fl_date - DATE '0001-01-01' + 1 AS date_ordinal
FROM flights
