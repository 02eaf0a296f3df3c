-- Past and scheduled flights together.
SELECT 'flights' AS source, * FROM ${_flights}
UNION ALL BY NAME
SELECT 'flights_test' AS source, * FROM ${_schedule}
