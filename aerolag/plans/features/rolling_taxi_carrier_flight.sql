SELECT flight_id, taxi_out_by_service, taxi_in_by_service
FROM ${_flight_history}
