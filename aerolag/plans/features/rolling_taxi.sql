SELECT flight_id, taxi_out_by_origin, taxi_in_by_dest, taxi_out_by_number, taxi_in_by_number
FROM ${_flight_history}
