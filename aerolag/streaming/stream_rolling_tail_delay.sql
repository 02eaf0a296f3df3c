SELECT
    key AS tail_num, max(fl_date) AS last_date, count(*) AS observed_days,
    if(count(dep_delay) FILTER (week = 0) >= 2, avg(dep_delay) FILTER (week = 0), NULL) AS recent_mean,
    if(count(dep_delay) FILTER (week = 1) >= 2, avg(dep_delay) FILTER (week = 1), NULL) AS lagged_mean
FROM (SELECT *, (max(nth) OVER (PARTITION BY key) - nth) // 7 AS week FROM ${_daily_figures} WHERE kind = 'tail')
GROUP BY key
