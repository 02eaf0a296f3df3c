SELECT
    fl_date, city_name,
    if(EXISTS (FROM weather w WHERE w.fl_date = n.fl_date AND w.city_name = n.city_name), 'incomplete', 'absent')
        AS reason,
    (SELECT count(*) FROM flights f WHERE f.fl_date = n.fl_date AND origin_city_name = n.city_name) AS departures,
    (SELECT count(*) FROM flights f WHERE f.fl_date = n.fl_date AND dest_city_name = n.city_name) AS arrivals,
    (
        SELECT count(DISTINCT response_id)
        FROM weather_responses r
        WHERE r.fl_date = n.fl_date AND r.city_name = n.city_name
    ) AS response_count
FROM ${_city_days} AS n
ANTI JOIN (FROM weather WHERE NOT isnan(wspd) AND NOT isnan(visibility)) USING (fl_date, city_name)
