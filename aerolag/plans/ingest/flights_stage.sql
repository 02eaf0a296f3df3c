SELECT
    coalesce(strftime(fl_date, '%Y-%m'), 'unknown') AS fl_month,
    count(*) AS row_count, min(flight_id) AS first_flight_id, max(flight_id) AS last_flight_id,
    count(arr_delay) AS delay_count, sum(arr_delay) AS delay_sum
FROM ${_flights}
GROUP BY ALL
