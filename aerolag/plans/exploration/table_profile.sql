SELECT
    table_name, column_name, ordinal_position::INT AS column_position,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
    bool_or(table_name = 'flights_test') OVER (PARTITION BY column_name) AS known_in_advance,
    if(table_name = 'flights', (SELECT count(*) FROM flights), (SELECT count(*) FROM flights_test)) AS row_count,
    (count(*) OVER (PARTITION BY table_name))::INT AS column_count
FROM information_schema.columns
WHERE table_name IN ('flights', 'flights_test')
