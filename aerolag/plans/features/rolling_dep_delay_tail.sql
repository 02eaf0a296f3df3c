SELECT flight_id, fl_date, tail_num, dep_delay_by_tail
FROM flights JOIN ${_flight_history} USING (flight_id)
