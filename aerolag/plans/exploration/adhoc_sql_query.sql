SELECT
    mkt_carrier, scheduled_count, count(flight_id) AS flown_count,
    avg(arr_delay) AS mean_arr_delay, max(fl_date) AS last_flown
FROM (SELECT mkt_carrier, count(*) AS scheduled_count FROM flights_test WHERE mkt_carrier IS NOT NULL GROUP BY ALL)
LEFT JOIN ${_flights} USING (mkt_carrier)
GROUP BY mkt_carrier, scheduled_count
