SELECT
    response_id, fl_date, city_name, usable, wspd, visibility, weathertype, conditions,
    CASE
        WHEN usable THEN NULL
        WHEN body IS NULL THEN 'no body'
        WHEN NOT json_valid(body) THEN 'not a whole JSON document'
        WHEN len(json_extract(body, '$.locations.*')) = 0 THEN 'no location'
        ELSE 'no values'
    END AS error
FROM ${_flattened_responses}
JOIN (SELECT DISTINCT response_id, body FROM weather_responses) USING (response_id)
