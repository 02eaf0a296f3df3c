WITH categories AS (
    SELECT
        arr_delay, mkt_carrier, mkt_carrier_fl_num::VARCHAR AS mkt_carrier_fl_num, tail_num,
        origin_airport_id::VARCHAR AS origin_airport_id, dest_airport_id::VARCHAR AS dest_airport_id,
        monthname(fl_date) AS "month", dayname(fl_date) AS weekday,
        if(crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60, crs_dep_time // 100 % 24, NULL)::VARCHAR
            AS dep_hour
    FROM ${_flights}
    WHERE arr_delay IS NOT NULL
), residuals AS (
    SELECT *, arr_delay - avg(arr_delay) OVER (PARTITION BY column_name, category) AS residual
    FROM (UNPIVOT categories ON COLUMNS(* EXCLUDE arr_delay) INTO NAME column_name VALUE category)
)
SELECT
    column_name, count(*) AS row_count, count(DISTINCT category) AS category_count,
    1 - avg(residual * residual) / nullif(var_pop(arr_delay), 0) AS explained_share,
    1 - (1 - explained_share) * (row_count - 1) / nullif(row_count - category_count, 0) AS adjusted_share
FROM residuals
GROUP BY column_name
