SELECT flight_id, arr_delay_by_origin, arr_delay_by_dest, arr_delay_by_tail, arr_delay_by_number
FROM ${_flight_history}
