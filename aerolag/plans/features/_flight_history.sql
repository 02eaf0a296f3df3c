-- Every lagged weekly feature of every flight.
SELECT
    flight_id,
    max(means.taxi_out) FILTER (kind = 'origin') AS taxi_out_by_origin,
    max(means.taxi_in) FILTER (kind = 'dest') AS taxi_in_by_dest,
    max(means.taxi_out) FILTER (kind = 'number') AS taxi_out_by_number,
    max(means.taxi_in) FILTER (kind = 'number') AS taxi_in_by_number,
    max(means.traffic) FILTER (kind = 'origin') AS traffic_by_origin,
    max(means.traffic) FILTER (kind = 'dest') AS traffic_by_dest,
    max(means.dep_delay) FILTER (kind = 'origin') AS dep_delay_by_origin,
    max(means.dep_delay) FILTER (kind = 'tail') AS dep_delay_by_tail,
    max(means.arr_delay) FILTER (kind = 'origin') AS arr_delay_by_origin,
    max(means.arr_delay) FILTER (kind = 'dest') AS arr_delay_by_dest,
    max(means.arr_delay) FILTER (kind = 'tail') AS arr_delay_by_tail,
    max(means.arr_delay) FILTER (kind = 'number') AS arr_delay_by_number,
    max(means.taxi_out) FILTER (kind = 'service') AS taxi_out_by_service,
    max(means.taxi_in) FILTER (kind = 'service') AS taxi_in_by_service
FROM ${_flight_keys}
LEFT JOIN ${_lagged_weeks} AS means USING (kind, key, fl_date)
GROUP BY flight_id
