WITH errors AS (
    SELECT kind, f.arr_delay, f.arr_delay - forecast.arr_delay AS error
    FROM ${_flight_keys} AS f JOIN ${_lagged_weeks} AS forecast USING (kind, key, fl_date)
    WHERE error IS NOT NULL
)
SELECT
    key_name, count(error) AS row_count, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse,
    if(min(arr_delay) < max(arr_delay), 1 - avg(error ^ 2) / var_pop(arr_delay), NULL) AS r2
FROM (
    VALUES
        ('origin', 'origin_airport_id'), ('dest', 'dest_airport_id'),
        ('tail', 'tail_num'), ('number', 'mkt_carrier_fl_num')
) AS keys(kind, key_name)
LEFT JOIN errors USING (kind)
GROUP BY key_name
