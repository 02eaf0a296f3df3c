SELECT
    mkt_carrier, strftime(fl_date, '%Y-%m') AS fl_month,
    count(*) AS row_count, count(arr_delay) AS delay_count, sum(arr_delay) AS delay_sum
FROM ${_flights}
JOIN (
    VALUES
        ('Q%', DATE '2018-01-01', DATE '2018-12-31'),
        ('Q%', DATE '2019-01-01', DATE '2019-12-31'),
        ('_1', DATE '2019-07-01', DATE '2019-12-31')
) AS extracts(pattern, first_day, last_day) ON fl_date BETWEEN first_day AND last_day AND mkt_carrier LIKE pattern
GROUP BY ALL
