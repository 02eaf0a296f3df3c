WITH departures AS (
    SELECT
        origin_airport_id, fl_date, taxi_out, crs_dep_time // 100 % 24 AS dep_hour,
        count(*) OVER (PARTITION BY origin_airport_id, fl_date, dep_hour) AS slot_departures
    FROM ${_flights}
    WHERE origin_airport_id IS NOT NULL AND fl_date IS NOT NULL
        AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
)
SELECT
    dep_hour, slot_departures, count(DISTINCT (origin_airport_id, fl_date)) AS slot_count,
    count(*) AS flight_count, avg(taxi_out) AS mean_taxi_out
FROM departures
GROUP BY ALL
