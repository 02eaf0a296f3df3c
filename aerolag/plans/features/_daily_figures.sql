-- One row per key and date with flights; "nth" numbers the key's dates.
SELECT
    kind, key, fl_date, row_number() OVER (PARTITION BY kind, key ORDER BY fl_date) AS nth,
    count(*) AS flight_count, count(mkt_carrier) AS traffic,
    avg(taxi_out) AS taxi_out, avg(taxi_in) AS taxi_in, avg(dep_delay) AS dep_delay, avg(arr_delay) AS arr_delay
FROM ${_flight_keys}
WHERE key IS NOT NULL AND fl_date IS NOT NULL
GROUP BY kind, key, fl_date
