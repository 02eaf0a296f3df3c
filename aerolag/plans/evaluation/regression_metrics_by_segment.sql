SELECT
    run_name, segment_type, coalesce(value, 'unknown') AS segment, count(*) AS row_count,
    avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse,
    if(min(arr_delay) < max(arr_delay), 1 - avg(error ^ 2) / var_pop(arr_delay), NULL) AS r2
FROM (
    SELECT
        run_name, arr_delay, error, unnest(['carrier', 'origin', 'month']) AS segment_type,
        unnest([mkt_carrier, origin_airport_id::TEXT, strftime(fl_date, '%Y-%m')]) AS value
    FROM ${_scored_delays}
)
GROUP BY ALL
