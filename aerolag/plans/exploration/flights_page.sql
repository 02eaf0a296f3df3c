SELECT
    row_number() OVER (ORDER BY fl_date, flight_id) AS sort_position,
    flight_id, fl_date, mkt_carrier, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, arr_delay
FROM ${_flights}
WHERE year(fl_date) IN (2018, 2019) AND mkt_carrier IS NOT NULL
QUALIFY sort_position BETWEEN 1001 AND 1500
