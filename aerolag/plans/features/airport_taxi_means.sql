SELECT
    flight_id,
    if(origin_airport_id IS NULL, NULL, avg(taxi_out) OVER (PARTITION BY origin_airport_id)) AS origin_mean_taxi_out,
    if(dest_airport_id IS NULL, NULL, avg(taxi_in) OVER (PARTITION BY dest_airport_id)) AS dest_mean_taxi_in
FROM ${_flights}
