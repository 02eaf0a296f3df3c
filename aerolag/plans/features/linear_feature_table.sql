WITH means AS ${_trailing_months}, features AS (
    SELECT
        flight_id, date_ordinal, f.taxi_out, f.taxi_in, crs_elapsed_time, air_time, distance,
        o.taxi_out AS taxi_out_by_origin, d.taxi_in AS taxi_in_by_dest,
        o.traffic AS traffic_by_origin, d.traffic AS traffic_by_dest, o.dep_delay AS dep_delay_by_origin,
        if(month(f.fl_date) = 1, 1, 0) AS month_1, if(month(f.fl_date) = 2, 1, 0) AS month_2,
        if(month(f.fl_date) = 3, 1, 0) AS month_3, if(month(f.fl_date) = 4, 1, 0) AS month_4,
        if(month(f.fl_date) = 5, 1, 0) AS month_5, if(month(f.fl_date) = 6, 1, 0) AS month_6,
        if(month(f.fl_date) = 7, 1, 0) AS month_7, if(month(f.fl_date) = 8, 1, 0) AS month_8,
        if(month(f.fl_date) = 9, 1, 0) AS month_9, if(month(f.fl_date) = 10, 1, 0) AS month_10,
        if(month(f.fl_date) = 11, 1, 0) AS month_11, if(month(f.fl_date) = 12, 1, 0) AS month_12,
        w.* EXCLUDE (flight_id, origin_ratio, dest_ratio),
        coalesce(f.arr_delay, (SELECT arr_delay_fill FROM ${_fill_values})) AS arr_delay
    FROM ${_flights} AS f
    JOIN ${flight_weather_features} AS w USING (flight_id)
    JOIN means AS o ON o.kind = 'origin' AND o.key = origin_airport_id::TEXT AND o.fl_date = f.fl_date
    JOIN means AS d ON d.kind = 'dest' AND d.key = dest_airport_id::TEXT AND d.fl_date = f.fl_date
)
SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL
