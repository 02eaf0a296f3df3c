-- The rolling features of every scheduled flight, over the 7 to 13 calendar days before it.
WITH scheduled AS (
    SELECT
        flight_id, fl_date,
        unnest(['origin', 'dest', 'tail', 'number', 'service']) AS kind,
        unnest([
            origin_airport_id::TEXT, dest_airport_id::TEXT, tail_num, mkt_carrier_fl_num::TEXT,
            mkt_carrier || '/' || mkt_carrier_fl_num
        ]) AS key
    FROM flights_test
), means AS (
    SELECT
        flight_id, s.kind,
        if(count(past.taxi_out) >= 2, avg(past.taxi_out), NULL) AS taxi_out,
        if(count(past.taxi_in) >= 2, avg(past.taxi_in), NULL) AS taxi_in,
        if(count(past.dep_delay) >= 2, avg(past.dep_delay), NULL) AS dep_delay,
        if(count(past.arr_delay) >= 2, avg(past.arr_delay), NULL) AS arr_delay,
        if(count(past.traffic) >= 2, avg(past.traffic), NULL) AS traffic
    FROM scheduled AS s
    LEFT JOIN ${_daily_figures} AS past
        ON past.kind = s.kind AND past.key = s.key AND past.fl_date BETWEEN s.fl_date - 13 AND s.fl_date - 7
    GROUP BY ALL
)
SELECT
    flight_id,
    max(means.taxi_out) FILTER (kind = 'origin') AS taxi_out_by_origin,
    max(means.taxi_in) FILTER (kind = 'dest') AS taxi_in_by_dest,
    max(means.taxi_out) FILTER (kind = 'number') AS taxi_out_by_number,
    max(means.taxi_in) FILTER (kind = 'number') AS taxi_in_by_number,
    max(means.traffic) FILTER (kind = 'origin') AS traffic_by_origin,
    max(means.traffic) FILTER (kind = 'dest') AS traffic_by_dest,
    max(means.dep_delay) FILTER (kind = 'origin') AS dep_delay_by_origin,
    max(means.dep_delay) FILTER (kind = 'tail') AS dep_delay_by_tail,
    max(means.arr_delay) FILTER (kind = 'origin') AS arr_delay_by_origin,
    max(means.arr_delay) FILTER (kind = 'dest') AS arr_delay_by_dest,
    max(means.arr_delay) FILTER (kind = 'tail') AS arr_delay_by_tail,
    max(means.arr_delay) FILTER (kind = 'number') AS arr_delay_by_number
FROM means
GROUP BY flight_id
