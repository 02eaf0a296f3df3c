-- Each flight once for every kind of key that a history is kept by.
SELECT
    flight_id, fl_date, mkt_carrier, taxi_out, taxi_in, dep_delay, arr_delay,
    unnest(['origin', 'dest', 'tail', 'number', 'service']) AS kind,
    unnest([
        origin_airport_id::TEXT, dest_airport_id::TEXT, tail_num, mkt_carrier_fl_num::TEXT,
        mkt_carrier || '/' || mkt_carrier_fl_num
    ]) AS key
FROM ${_flights}
