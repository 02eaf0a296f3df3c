SELECT
    flight_id, row_number() OVER (ORDER BY fl_date NULLS LAST, flight_id) AS sort_position,
    fl_date, mkt_carrier, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, arr_delay
FROM ${_flights}
