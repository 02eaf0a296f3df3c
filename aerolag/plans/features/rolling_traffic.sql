SELECT flight_id, traffic_by_origin, traffic_by_dest
FROM ${_flight_history}
