SELECT
    l.* EXCLUDE (arr_delay), federal_holiday,
    date_ordinal::DOUBLE * origin_airport_id AS date_x_origin, date_ordinal::DOUBLE * dest_airport_id AS date_x_dest,
    l.arr_delay
FROM ${linear_feature_table} AS l
JOIN ${flight_holiday_features} USING (flight_id)
JOIN flights USING (flight_id)
