WITH visits AS (
    SELECT
        unnest(['origin', 'dest']) AS role, unnest([origin_city_name, dest_city_name]) AS city_name,
        fl_date, cancelled, arr_delay
    FROM ${_flights}
), pooled AS (
    SELECT fl_date, city_name, flatten(list(string_split(conditions, ', '))) AS labels FROM weather GROUP BY ALL
)
SELECT
    role,
    CASE
        WHEN list_contains(labels, 'Snow') THEN 'Snow'
        WHEN list_contains(labels, 'Rain') THEN 'Rain'
        WHEN list_contains(labels, 'Overcast') THEN 'Overcast'
        WHEN list_contains(labels, 'Partially cloudy') THEN 'Partially cloudy'
        WHEN list_contains(labels, 'Clear') THEN 'Clear'
        ELSE 'unknown'
    END AS sky,
    count(*) AS flight_count, count(*) FILTER (cancelled = 1) AS cancelled_count,
    avg(arr_delay) AS mean_arr_delay, avg((arr_delay > 0)::INT) AS late_share
FROM visits LEFT JOIN pooled USING (fl_date, city_name)
GROUP BY ALL
