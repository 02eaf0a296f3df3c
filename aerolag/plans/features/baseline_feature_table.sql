SELECT
    flight_id, date_ordinal, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time, crs_arr_time,
    coalesce(crs_elapsed_time, crs_elapsed_time_fill) AS crs_elapsed_time, distance,
    coalesce(arr_delay, arr_delay_fill) AS arr_delay
FROM ${_flights}, ${_fill_values}
