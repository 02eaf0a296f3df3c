SELECT
    file_name, try_cast(f[2] AS DATE) AS fl_date, f[3] AS city_name,
    try_cast(f[4] AS DOUBLE) AS wspd, try_cast(f[5] AS DOUBLE) AS visibility, f[6] AS weathertype, f[7] AS conditions
FROM (
    SELECT
        file_name,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM weather_csv_lines
)
WHERE well_quoted AND len(f) = 7
    AND f[2] IS NOT DISTINCT FROM strftime(try_cast(f[2] AS DATE), '%Y-%m-%d')
    AND regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') IS NOT false
    AND regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') IS NOT false
