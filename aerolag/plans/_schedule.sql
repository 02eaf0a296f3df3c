-- The schedule with null for NaN and with the date as a day count.
SELECT * REPLACE (
    if(isnan(crs_elapsed_time), NULL, crs_elapsed_time) AS crs_elapsed_time,
    if(isnan(flights), NULL, flights) AS flights, if(isnan(distance), NULL, distance) AS distance
), fl_date - DATE '0001-01-01' + 1 AS date_ordinal
FROM flights_test
