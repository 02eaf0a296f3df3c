WITH identified AS (
    SELECT * EXCLUDE (date_ordinal), dense_rank() OVER (
        ORDER BY fl_date, mkt_unique_carrier, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time
    ) AS flight
    FROM ${_flights}
    WHERE fl_date IS NOT NULL AND mkt_unique_carrier IS NOT NULL AND mkt_carrier_fl_num IS NOT NULL
        AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL AND crs_dep_time IS NOT NULL
), versions AS (
    SELECT flight, count(*) > 1 AS corrected
    FROM (SELECT DISTINCT * EXCLUDE (flight_id) FROM identified)
    GROUP BY flight
)
SELECT identified.* EXCLUDE (flight), count(*) OVER (PARTITION BY flight) AS report_count, corrected
FROM identified JOIN versions USING (flight)
QUALIFY flight_id = max(flight_id) OVER (PARTITION BY flight)
