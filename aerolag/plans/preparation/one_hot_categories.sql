WITH vocabulary AS (
    SELECT block, value, (row_number() OVER (ORDER BY block, value) - 1)::INT AS position
    FROM (SELECT DISTINCT unnest([1, 2, 3]) AS block, unnest([mkt_carrier, origin, dest]) AS value FROM flights)
    WHERE value IS NOT NULL
)
SELECT
    source, flight_id,
    (SELECT position FROM vocabulary WHERE block = 1 AND value = mkt_carrier) AS carrier_position,
    (SELECT position FROM vocabulary WHERE block = 2 AND value = origin) AS origin_position,
    (SELECT position FROM vocabulary WHERE block = 3 AND value = dest) AS dest_position,
    (SELECT count(*)::INT FROM vocabulary) AS width
FROM ${_history_and_schedule}
