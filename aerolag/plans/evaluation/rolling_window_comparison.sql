WITH frames AS (
    SELECT *
    FROM (VALUES ('origin', 'origin_airport_id'), ('tail', 'tail_num')) AS keys(kind, key_name),
        (VALUES (7, 0), (7, 7), (30, 0), (30, 7)) AS sizes(span_days, lag_days)
), daily AS ${_daily_figures}, features AS (
    SELECT kind, span_days, lag_days, key, today.fl_date, avg(dep_delay ORDER BY nth) AS feature
    FROM (
        SELECT kind, span_days, lag_days, key, fl_date, nth - lag_days - unnest(range(span_days)) AS nth
        FROM daily JOIN frames USING (kind)
    ) AS today
    JOIN daily USING (kind, key, nth)
    GROUP BY ALL
    HAVING count(dep_delay) >= 2
), pairs AS (
    SELECT * FROM features JOIN ${_flight_keys} USING (kind, key, fl_date) WHERE arr_delay IS NOT NULL
)
SELECT
    key_name, span_days, lag_days, count(feature) AS pair_count,
    CASE
        WHEN stddev_pop(feature) > 1e-12 * abs(avg(feature)) AND min(arr_delay) < max(arr_delay)
        THEN corr(feature, arr_delay)
    END AS correlation
FROM frames LEFT JOIN pairs USING (kind, span_days, lag_days)
GROUP BY ALL
