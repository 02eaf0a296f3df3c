WITH numbers AS (
    SELECT
        mkt_carrier, mkt_carrier_fl_num, count(*) AS flight_count,
        count(*) FILTER (arr_delay > 0) / count(*) AS late_share, avg(arr_delay) AS mean_arr_delay
    FROM ${_flights}
    WHERE mkt_carrier IS NOT NULL AND mkt_carrier_fl_num IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT mkt_carrier, (row_number() OVER by_lateness)::INT AS place, * EXCLUDE (mkt_carrier)
FROM numbers
WINDOW by_lateness AS (PARTITION BY mkt_carrier ORDER BY late_share DESC, flight_count DESC, mkt_carrier_fl_num)
QUALIFY place <= 10
