SELECT
    key::BIGINT AS origin_airport_id, fl_date, d.traffic, d.dep_delay AS mean_dep_delay, d.taxi_out AS mean_taxi_out,
    m.traffic AS traffic_30, m.dep_delay AS dep_delay_30, m.taxi_out AS taxi_out_30
FROM ${_daily_figures} AS d
JOIN ${_trailing_months} AS m USING (kind, key, fl_date)
WHERE kind = 'origin'
