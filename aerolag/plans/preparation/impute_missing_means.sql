SELECT
    flight_id,
    coalesce(arr_delay, avg(arr_delay) OVER ()) AS arr_delay_plain,
    coalesce(arr_delay, arr_delay_fill) AS arr_delay_inlier,
    coalesce(dep_delay, avg(dep_delay) OVER ()) AS dep_delay_plain,
    coalesce(dep_delay, dep_delay_fill) AS dep_delay_inlier,
    coalesce(air_time, avg(air_time) OVER ()) AS air_time_plain,
    coalesce(air_time, air_time_fill) AS air_time_inlier
FROM ${_flights}, ${_fill_values}
