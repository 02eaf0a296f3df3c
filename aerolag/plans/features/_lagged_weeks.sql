-- For each key and date, the means over its 7th to 13th earlier dates.
WITH daily AS ${_daily_figures}
SELECT
    kind, key, today.fl_date,
    if(count(past.taxi_out) >= 2, avg(past.taxi_out), NULL) AS taxi_out,
    if(count(past.taxi_in) >= 2, avg(past.taxi_in), NULL) AS taxi_in,
    if(count(past.dep_delay) >= 2, avg(past.dep_delay), NULL) AS dep_delay,
    if(count(past.arr_delay) >= 2, avg(past.arr_delay), NULL) AS arr_delay,
    if(count(past.traffic) >= 2, avg(past.traffic), NULL) AS traffic
FROM (SELECT kind, key, fl_date, nth - unnest(generate_series(7, 13)) AS nth FROM daily) AS today
JOIN daily AS past USING (kind, key, nth)
GROUP BY ALL
