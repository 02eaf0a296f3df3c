SELECT
    flight_id, fl_date,
    max(if(holiday_type = 'Federal holiday', 1, 0)) AS federal_holiday,
    max(if(holiday_type = 'Observance', 1, 0)) AS observance,
    max(if(holiday_type = 'State holiday', 1, 0)) AS state_holiday,
    max(if(holiday_type = 'Local holiday', 1, 0)) AS local_holiday
FROM flights LEFT JOIN holidays ON holiday_date = fl_date
GROUP BY flight_id, fl_date
