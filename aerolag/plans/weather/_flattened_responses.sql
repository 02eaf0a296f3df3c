-- Every distinct response with the first reading of its first location.
WITH documents AS (
    SELECT DISTINCT response_id, fl_date, city_name, fetched_at, if(json_valid(body), body, '{}') AS document
    FROM weather_responses
), readings AS (
    SELECT *, json_extract(json_extract(document, '$.locations.*')[1], '$.values[0]') AS reading FROM documents
), fields AS (
    SELECT
        *,
        try_cast(json_extract_string(reading, '$.wspd') AS DOUBLE) AS wind,
        try_cast(json_extract_string(reading, '$.visibility') AS DOUBLE) AS sight
    FROM readings
)
SELECT
    response_id, fl_date, city_name, fetched_at, reading IS NOT NULL AS usable,
    if(isfinite(wind), wind, NULL) AS wspd,
    if(isfinite(sight), sight, NULL) AS visibility,
    if(
        json_type(reading, '$.weathertype') IN ('OBJECT', 'ARRAY'), NULL,
        nullif(json_extract_string(reading, '$.weathertype'), '')
    ) AS weathertype,
    if(
        json_type(reading, '$.conditions') IN ('OBJECT', 'ARRAY'), NULL,
        nullif(json_extract_string(reading, '$.conditions'), '')
    ) AS conditions
FROM fields
