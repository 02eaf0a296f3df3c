SELECT
    origin_airport_id,
    CASE
        WHEN month(fl_date) IN (12, 1, 2) THEN 'winter'
        WHEN month(fl_date) <= 5 THEN 'spring'
        WHEN month(fl_date) <= 8 THEN 'summer'
        ELSE 'autumn'
    END AS season,
    federal_holiday, count(DISTINCT fl_date) AS day_count, count(*) AS flight_count,
    avg(arr_delay) AS mean_arr_delay, avg((arr_delay > 0)::INT) AS late_share
FROM ${_flights} JOIN ${flight_holiday_features} USING (flight_id, fl_date)
WHERE origin_airport_id IS NOT NULL
GROUP BY ALL
