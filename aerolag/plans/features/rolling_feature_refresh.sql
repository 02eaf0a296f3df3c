SELECT
    key::BIGINT AS origin_airport_id, fl_date, flight_count,
    d.dep_delay AS mean_dep_delay, w.dep_delay AS dep_delay_by_origin
FROM ${_daily_figures} AS d
LEFT JOIN ${_lagged_weeks} AS w USING (kind, key, fl_date)
WHERE kind = 'origin'
