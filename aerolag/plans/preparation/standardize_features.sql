WITH features AS (
    UNPIVOT (
        SELECT source, flight_id, COLUMNS(* EXCLUDE (source, flight_id))::DOUBLE
        FROM (
            SELECT
                source, flight_id, date_ordinal, mkt_carrier_fl_num, origin_airport_id, dest_airport_id,
                crs_dep_time, crs_arr_time, crs_elapsed_time, distance
            FROM ${_history_and_schedule}
        )
    ) ON COLUMNS(* EXCLUDE (source, flight_id))
), fitted AS (
    SELECT name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM features
    WHERE source = 'flights'
    GROUP BY name
), scores AS (
    SELECT source, flight_id, name, (value - mean) / deviation AS z FROM features JOIN fitted USING (name)
)
SELECT
    source, flight_id,
    max(z) FILTER (name = 'date_ordinal') AS z_date_ordinal,
    max(z) FILTER (name = 'mkt_carrier_fl_num') AS z_mkt_carrier_fl_num,
    max(z) FILTER (name = 'origin_airport_id') AS z_origin_airport_id,
    max(z) FILTER (name = 'dest_airport_id') AS z_dest_airport_id,
    max(z) FILTER (name = 'crs_dep_time') AS z_crs_dep_time,
    max(z) FILTER (name = 'crs_arr_time') AS z_crs_arr_time,
    max(z) FILTER (name = 'crs_elapsed_time') AS z_crs_elapsed_time,
    max(z) FILTER (name = 'distance') AS z_distance
FROM ${_history_and_schedule} LEFT JOIN scores USING (source, flight_id)
GROUP BY source, flight_id
