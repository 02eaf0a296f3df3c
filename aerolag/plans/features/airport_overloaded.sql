SELECT
    flight_id, taxi_out_by_origin AS origin_taxi_out, taxi_in_by_dest AS dest_taxi_in,
    (taxi_out_by_origin - 20 > 0.000001)::INT AS origin_overloaded,
    (taxi_in_by_dest - 8 > 0.000001)::INT AS dest_overloaded
FROM ${_schedule_history}
