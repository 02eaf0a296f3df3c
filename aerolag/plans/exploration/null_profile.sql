WITH counts AS (
    SELECT 'flights' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (date_ordinal))) FROM ${_flights}
    UNION ALL BY NAME
    SELECT 'flights_test' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (date_ordinal)))
    FROM ${_schedule}
    UNION ALL BY NAME
    SELECT 'weather' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ${_weather}
)
SELECT
    table_name, name AS column_name, row_count, row_count - value AS null_count,
    100 * null_count / nullif(row_count, 0) AS null_percent
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)))
