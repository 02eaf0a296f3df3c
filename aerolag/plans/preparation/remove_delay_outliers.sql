SELECT flight_id, fl_date, mkt_carrier, origin_airport_id, dest_airport_id, arr_delay
FROM flights
WHERE flight_id IN (SELECT flight_id FROM ${_flight_measures} WHERE column_name = 'arr_delay' AND inside)
