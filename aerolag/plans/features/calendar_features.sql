SELECT
    source, flight_id, fl_date - DATE '0001-01-01' + 1 AS date_ordinal,
    if(month(fl_date) = 1, 1, 0) AS month_1, if(month(fl_date) = 2, 1, 0) AS month_2,
    if(month(fl_date) = 3, 1, 0) AS month_3, if(month(fl_date) = 4, 1, 0) AS month_4,
    if(month(fl_date) = 5, 1, 0) AS month_5, if(month(fl_date) = 6, 1, 0) AS month_6,
    if(month(fl_date) = 7, 1, 0) AS month_7, if(month(fl_date) = 8, 1, 0) AS month_8,
    if(month(fl_date) = 9, 1, 0) AS month_9, if(month(fl_date) = 10, 1, 0) AS month_10,
    if(month(fl_date) = 11, 1, 0) AS month_11, if(month(fl_date) = 12, 1, 0) AS month_12,
    if(month(fl_date) IN (12, 1, 2), 1, 0) AS winter, if(month(fl_date) IN (3, 4, 5), 1, 0) AS spring,
    if(month(fl_date) IN (6, 7, 8), 1, 0) AS summer, if(month(fl_date) IN (9, 10, 11), 1, 0) AS autumn
FROM ${_history_and_schedule}
