SELECT
    file_name, coalesce(strftime(fl_date, '%Y-%m'), 'unknown') AS fl_month,
    count(*) AS flight_count, sum(arr_delay) AS delay_sum
FROM (SELECT DISTINCT file_name, line_text, fl_date, arr_delay FROM ${_parsed_flight_lines} WHERE status = 'good')
GROUP BY ALL
