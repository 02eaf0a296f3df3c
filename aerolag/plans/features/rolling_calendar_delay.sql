SELECT
    flight_id,
    count(dep_delay) FILTER (kind = 'origin')::INT AS origin_days,
    if(origin_days >= 2, avg(dep_delay) FILTER (kind = 'origin'), NULL) AS dep_delay_by_origin,
    count(dep_delay) FILTER (kind = 'tail')::INT AS tail_days,
    if(tail_days >= 2, avg(dep_delay) FILTER (kind = 'tail'), NULL) AS dep_delay_by_tail
FROM (SELECT flight_id, kind, key, fl_date - unnest(generate_series(7, 13))::INT AS fl_date FROM ${_flight_keys})
LEFT JOIN ${_daily_figures} USING (kind, key, fl_date)
GROUP BY flight_id
