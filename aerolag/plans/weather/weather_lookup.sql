SELECT
    fl_date, city_name, CASE WHEN usable THEN 'ok' WHEN asked THEN 'failed' ELSE 'unanswered' END AS status,
    wspd, visibility, weathertype, conditions
FROM ${_city_days}
LEFT JOIN ${_latest_readings} USING (fl_date, city_name)
LEFT JOIN (SELECT DISTINCT fl_date, city_name, true AS asked FROM weather_responses) USING (fl_date, city_name)
