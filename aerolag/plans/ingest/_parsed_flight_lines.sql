-- Every line of the flight extracts with its status and typed fields.
SELECT
    file_name, line_text,
    CASE
        WHEN line_text = '' OR starts_with(line_text, 'fl_date,') THEN 'skipped'
        WHEN NOT well_quoted OR len(f) <> 39 THEN 'bad'
        WHEN f[1] IS DISTINCT FROM strftime(try_cast(f[1] AS DATE), '%Y-%m-%d') THEN 'bad'
        WHEN false IN [
            regexp_full_match(f[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            FOR i IN [14, 15, 18, 21, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 37, 38]
        ] THEN 'bad'
        WHEN false IN [
            f[i] IS NULL OR regexp_full_match(f[i], '[+-]?\d+(\.0)?') AND try_cast(f[i] AS INT) IS NOT NULL
            FOR i IN [12, 13, 16, 17, 19, 20, 22, 24, 36]
        ] THEN 'bad'
        WHEN false IN [
            f[i] IS NULL OR regexp_full_match(f[i], '[+-]?\d+(\.0)?') AND try_cast(f[i] AS BIGINT) IS NOT NULL
            FOR i IN [3, 5, 6, 9]
        ] THEN 'bad'
        ELSE 'good'
    END AS status,
    try_cast(f[1] AS DATE) AS fl_date, f[2] AS mkt_carrier, try_cast(f[3] AS BIGINT) AS mkt_carrier_fl_num,
    f[4] AS tail_num, try_cast(f[5] AS BIGINT) AS op_carrier_fl_num, try_cast(f[6] AS BIGINT) AS origin_airport_id,
    f[7] AS origin, f[8] AS origin_city_name, try_cast(f[9] AS BIGINT) AS dest_airport_id, f[10] AS dest,
    f[11] AS dest_city_name, try_cast(f[12] AS INT) AS crs_dep_time, try_cast(f[13] AS INT) AS dep_time,
    try_cast(f[14] AS DOUBLE) AS dep_delay, try_cast(f[15] AS DOUBLE) AS taxi_out,
    try_cast(f[16] AS INT) AS wheels_off, try_cast(f[17] AS INT) AS wheels_on, try_cast(f[18] AS DOUBLE) AS taxi_in,
    try_cast(f[19] AS INT) AS crs_arr_time, try_cast(f[20] AS INT) AS arr_time,
    try_cast(f[21] AS DOUBLE) AS arr_delay, try_cast(f[22] AS INT) AS cancelled, f[23] AS cancellation_code,
    try_cast(f[24] AS INT) AS diverted, f[25] AS dup, try_cast(f[26] AS DOUBLE) AS crs_elapsed_time,
    try_cast(f[27] AS DOUBLE) AS actual_elapsed_time, try_cast(f[28] AS DOUBLE) AS air_time,
    try_cast(f[29] AS DOUBLE) AS flights, try_cast(f[30] AS DOUBLE) AS distance,
    try_cast(f[31] AS DOUBLE) AS carrier_delay, try_cast(f[32] AS DOUBLE) AS weather_delay,
    try_cast(f[33] AS DOUBLE) AS nas_delay, try_cast(f[34] AS DOUBLE) AS security_delay,
    try_cast(f[35] AS DOUBLE) AS late_aircraft_delay, try_cast(f[36] AS INT) AS first_dep_time,
    try_cast(f[37] AS DOUBLE) AS total_add_gtime, try_cast(f[38] AS DOUBLE) AS longest_add_gtime, f[39] AS no_name
FROM (
    SELECT
        file_name, line_text,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM flight_csv_lines
)
