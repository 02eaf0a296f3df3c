SELECT
    fl_date, nullif(mkt_carrier, '') AS mkt_carrier, mkt_carrier_fl_num, nullif(tail_num, '') AS tail_num,
    op_carrier_fl_num, origin_airport_id, nullif(origin, '') AS origin,
    nullif(origin_city_name, '') AS origin_city_name, dest_airport_id, nullif(dest, '') AS dest,
    nullif(dest_city_name, '') AS dest_city_name, crs_dep_time, dep_time, dep_delay, taxi_out, wheels_off,
    wheels_on, taxi_in, crs_arr_time, arr_time, arr_delay, cancelled,
    nullif(cancellation_code, '') AS cancellation_code, diverted, nullif(dup, '') AS dup, crs_elapsed_time,
    actual_elapsed_time, air_time, flights, distance, carrier_delay, weather_delay, nas_delay, security_delay,
    late_aircraft_delay, first_dep_time, total_add_gtime, longest_add_gtime, nullif(no_name, '') AS no_name
FROM ${_flights}
WHERE fl_date >= DATE '2019-01-01' AND fl_date < DATE '2019-12-31' AND mkt_carrier IS NOT NULL
