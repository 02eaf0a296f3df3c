SELECT flight_id, fl_date, origin_airport_id, dep_delay_by_origin
FROM flights JOIN ${_flight_history} USING (flight_id)
