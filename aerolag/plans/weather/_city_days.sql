-- The cities and days that the flights need weather for.
SELECT *
FROM (SELECT fl_date, origin_city_name AS city_name FROM flights UNION SELECT fl_date, dest_city_name FROM flights)
WHERE fl_date IS NOT NULL AND city_name IS NOT NULL
