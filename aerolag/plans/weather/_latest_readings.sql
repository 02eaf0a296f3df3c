-- The latest usable response of each city and day.
SELECT *
FROM ${_flattened_responses}
WHERE usable AND fl_date IS NOT NULL AND city_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fl_date, city_name ORDER BY fetched_at DESC, response_id DESC) = 1
