SELECT
    flight_id, date_ordinal, crs_elapsed_time, air_time, distance,
    h.* EXCLUDE (flight_id, taxi_out_by_service, taxi_in_by_service),
    if(month(fl_date) = 1, 1, 0) AS month_1, if(month(fl_date) = 2, 1, 0) AS month_2,
    if(month(fl_date) = 3, 1, 0) AS month_3, if(month(fl_date) = 4, 1, 0) AS month_4,
    if(month(fl_date) = 5, 1, 0) AS month_5, if(month(fl_date) = 6, 1, 0) AS month_6,
    if(month(fl_date) = 7, 1, 0) AS month_7, if(month(fl_date) = 8, 1, 0) AS month_8,
    if(month(fl_date) = 9, 1, 0) AS month_9, if(month(fl_date) = 10, 1, 0) AS month_10,
    if(month(fl_date) = 11, 1, 0) AS month_11, if(month(fl_date) = 12, 1, 0) AS month_12,
    w.* EXCLUDE (flight_id),
    if(fl_date IN (SELECT holiday_date FROM holidays WHERE holiday_type = 'Federal holiday'), 1, 0) AS federal_holiday,
    date_ordinal::DOUBLE * origin_airport_id AS date_x_origin,
    date_ordinal::DOUBLE * dest_airport_id AS date_x_dest,
    date_ordinal::DOUBLE * mkt_carrier_fl_num::DOUBLE AS date_x_number,
    date_ordinal::DOUBLE * tail AS date_x_tail,
    date_ordinal::DOUBLE * origin_airport_id * tail AS date_x_origin_x_tail,
    date_ordinal::DOUBLE * dest_airport_id * tail AS date_x_dest_x_tail,
    mkt_carrier_fl_num::DOUBLE * origin_airport_id AS number_x_origin,
    mkt_carrier_fl_num::DOUBLE * dest_airport_id AS number_x_dest,
    taxi_out_by_origin * tail AS taxi_out_by_origin_x_tail,
    taxi_in_by_dest * tail AS taxi_in_by_dest_x_tail,
    arr_delay
FROM (SELECT *, ('0x' || md5(tail_num)[:8])::BIGINT % 1048576 AS tail FROM ${_flights})
JOIN ${_flight_history} AS h USING (flight_id)
JOIN ${flight_weather_features} AS w USING (flight_id)
