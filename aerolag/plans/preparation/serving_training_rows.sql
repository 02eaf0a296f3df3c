SELECT * EXCLUDE (tail_num), if(arr_delay > 0, 1, 0) AS late
FROM (
    SELECT
        flight_id, tail_num, fl_date, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time,
        crs_arr_time, crs_elapsed_time, distance, arr_delay
    FROM ${_flights}
)
WHERE COLUMNS(* EXCLUDE (arr_delay)) IS NOT NULL
