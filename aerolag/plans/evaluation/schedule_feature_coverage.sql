SELECT
    fl_date, feature, count(*) AS flight_count, count(value) AS known_count, count(value) / count(*) AS known_share
FROM (FROM ${_schedule_history} UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (flight_id)))))
JOIN flights_test USING (flight_id)
WHERE fl_date IS NOT NULL
GROUP BY fl_date, feature
