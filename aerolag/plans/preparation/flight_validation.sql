WITH reports AS ${_flights}
SELECT flight_id, 'missing_key' AS rule
FROM reports
WHERE fl_date IS NULL OR mkt_carrier IS NULL OR mkt_carrier_fl_num IS NULL
    OR origin_airport_id IS NULL OR dest_airport_id IS NULL
UNION
SELECT flight_id, 'bad_clock'
FROM (SELECT flight_id, unnest([crs_dep_time, dep_time, crs_arr_time, arr_time]) AS clock FROM reports)
WHERE clock < 0 OR clock > 2400 OR clock % 100 >= 60
UNION
SELECT flight_id, 'bad_duration' FROM reports WHERE crs_elapsed_time <= 0
UNION
SELECT flight_id, 'elapsed_mismatch' FROM reports WHERE abs(taxi_out + air_time + taxi_in - actual_elapsed_time) > 0.5
UNION
SELECT flight_id, 'delay_mismatch'
FROM reports
WHERE abs(dep_delay + actual_elapsed_time - crs_elapsed_time - arr_delay) > 0.5
UNION
SELECT flight_id, 'missing_delay' FROM reports WHERE arr_delay IS NULL AND cancelled = 0 AND diverted = 0
UNION
SELECT unnest(ids[2:]), 'repeated'
FROM (SELECT * EXCLUDE (flight_id), list(flight_id ORDER BY flight_id) AS ids FROM reports GROUP BY ALL)
