WITH departures AS (
    SELECT tail_num, fl_date, crs_dep_time, arr_delay
    FROM ${_flights}
    WHERE tail_num <> '' AND fl_date IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
), legs AS (
    SELECT tail_num, fl_date, crs_dep_time, avg(arr_delay) AS inbound_delay FROM departures GROUP BY ALL
)
SELECT
    floor(inbound_delay / 15)::BIGINT * 15 AS inbound_bin, count(*) AS flight_count,
    avg(arr_delay) AS mean_arr_delay, avg((arr_delay > 0)::INT) AS late_share
FROM departures
ASOF JOIN legs ON departures.tail_num = legs.tail_num AND departures.fl_date = legs.fl_date
    AND departures.crs_dep_time > legs.crs_dep_time
WHERE inbound_delay IS NOT NULL
GROUP BY ALL
