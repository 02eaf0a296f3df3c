WITH daily AS (
    SELECT
        fl_date, city_name, avg(wspd) AS wspd, avg(visibility) AS visibility,
        flatten(list(string_split(conditions, ', '))) AS labels
    FROM ${_weather}
    GROUP BY fl_date, city_name
)
SELECT
    flight_id,
    o.wspd AS origin_wspd,
    o.visibility AS origin_visibility,
    (o.wspd + 0.01) / nullif(o.visibility + 0.01, 0) AS origin_ratio,
    if(list_contains(o.labels, 'Overcast'), 1, 0) AS origin_overcast,
    if(list_contains(o.labels, 'Partially cloudy'), 1, 0) AS origin_partially_cloudy,
    if(list_contains(o.labels, 'Rain'), 1, 0) AS origin_rain,
    if(list_contains(o.labels, 'Snow'), 1, 0) AS origin_snow,
    d.wspd AS dest_wspd,
    d.visibility AS dest_visibility,
    (d.wspd + 0.01) / nullif(d.visibility + 0.01, 0) AS dest_ratio,
    if(list_contains(d.labels, 'Overcast'), 1, 0) AS dest_overcast,
    if(list_contains(d.labels, 'Partially cloudy'), 1, 0) AS dest_partially_cloudy,
    if(list_contains(d.labels, 'Rain'), 1, 0) AS dest_rain,
    if(list_contains(d.labels, 'Snow'), 1, 0) AS dest_snow
FROM flights AS f
LEFT JOIN daily AS o ON o.fl_date = f.fl_date AND o.city_name = f.origin_city_name
LEFT JOIN daily AS d ON d.fl_date = f.fl_date AND d.city_name = f.dest_city_name
