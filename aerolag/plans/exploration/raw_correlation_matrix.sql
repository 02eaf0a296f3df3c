WITH source AS (
    SELECT
        flight_id, arr_delay, date_ordinal, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time,
        crs_arr_time, crs_elapsed_time, distance
    FROM ${_flights}
), names AS (
    SELECT column_name AS name FROM (DESCRIBE SELECT * EXCLUDE (flight_id) FROM source)
), cells AS (
    UNPIVOT (SELECT flight_id, COLUMNS(* EXCLUDE (flight_id))::DOUBLE FROM source) ON COLUMNS(* EXCLUDE (flight_id))
), found AS (
    SELECT
        x.name AS column_a, y.name AS column_b, count(*) AS pair_count,
        if(min(x.value) < max(x.value) AND min(y.value) < max(y.value), corr(x.value, y.value), NULL) AS correlation
    FROM cells AS x JOIN cells AS y USING (flight_id)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names AS a, names AS b)
LEFT JOIN found USING (column_a, column_b)
