SELECT
    name AS column_name, value AS distinct_count,
    CASE
        WHEN value = 0 THEN 'empty' WHEN value = 1 THEN 'constant' WHEN value <= 50 THEN 'encodable' ELSE 'too_many'
    END AS verdict
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE (flight_id, date_ordinal))) FROM ${_flights}) ON COLUMNS(*))
