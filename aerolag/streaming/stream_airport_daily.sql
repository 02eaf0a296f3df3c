SELECT
    key::BIGINT AS airport_id, fl_date,
    coalesce(max(traffic) FILTER (kind = 'origin'), 0) AS departures,
    coalesce(max(traffic) FILTER (kind = 'dest'), 0) AS arrivals,
    max(dep_delay) FILTER (kind = 'origin') AS mean_dep_delay, max(taxi_out) FILTER (kind = 'origin') AS mean_taxi_out,
    max(arr_delay) FILTER (kind = 'dest') AS mean_arr_delay, max(taxi_in) FILTER (kind = 'dest') AS mean_taxi_in
FROM ${_daily_figures}
WHERE kind IN ('origin', 'dest')
GROUP BY key, fl_date
