SELECT
    fl_date, city_name,
    strftime(fl_date, '%Y-%m-%dT00:00:00') AS start_date_time, strftime(fl_date, '%Y-%m-%dT23:59:00') AS end_date_time,
    24 AS aggregate_hours, 'metric' AS unit_group, 'json' AS content_type,
    '0:0:00' AS day_start_time, '0:0:00' AS day_end_time
FROM ${_city_days}
