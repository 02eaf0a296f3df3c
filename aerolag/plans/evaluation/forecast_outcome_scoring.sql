WITH known AS (
    SELECT fl_date, mkt_unique_carrier, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time
    FROM flights
    UNION
    SELECT fl_date, mkt_unique_carrier, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time
    FROM flights_test
), daily AS (
    SELECT origin_airport_id AS airport, fl_date AS day, avg(arr_delay) AS delay FROM ${_flights} GROUP BY ALL
), forecast AS (
    SELECT flight.*, if(count(delay) >= 2, avg(delay), NULL) AS predicted
    FROM (SELECT * FROM known WHERE COLUMNS(*) IS NOT NULL) AS flight
    LEFT JOIN daily ON airport = origin_airport_id AND day BETWEEN fl_date - 13 AND fl_date - 7
    GROUP BY ALL
), latest AS (
    SELECT * FROM ${_flights}
    QUALIFY flight_id = max(flight_id) OVER (
        PARTITION BY fl_date, mkt_unique_carrier, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time
    )
), matched AS (
    SELECT *, arr_delay - predicted AS error, if(predicted IS NOT NULL, arr_delay, NULL) AS scored
    FROM forecast
    LEFT JOIN latest
        USING (fl_date, mkt_unique_carrier, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time)
)
SELECT
    strftime(fl_date, '%Y-%m') AS fl_month,
    mkt_unique_carrier,
    count(error) AS scored_count,
    count(*) FILTER (predicted IS NOT NULL AND flight_id IS NOT NULL AND arr_delay IS NULL) AS no_outcome_count,
    count(*) FILTER (flight_id IS NULL) AS pending_count,
    count(*) FILTER (predicted IS NULL) AS unforecast_count,
    avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse,
    if(min(scored) < max(scored), 1 - avg(error * error) / var_pop(scored), NULL) AS r2
FROM matched
WHERE predicted IS NOT NULL OR flight_id IS NOT NULL
GROUP BY ALL
