WITH dated AS (
    SELECT event_id, user_id, ts::DATE AS event_date, if(isnan(value), NULL, value) AS value FROM events
), daily AS (
    SELECT user_id, event_date, avg(value) AS value, count(*) AS traffic
    FROM dated
    WHERE event_date IS NOT NULL
    GROUP BY ALL
), rolled AS (
    SELECT
        user_id, event_date,
        if(count(value) OVER w >= 2, avg(value) OVER w, NULL) AS value_by_user,
        if(count(traffic) OVER w >= 2, avg(traffic) OVER w, NULL) AS traffic_by_user
    FROM daily
    WINDOW w AS (PARTITION BY user_id ORDER BY event_date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING)
)
SELECT event_id, user_id, event_date, value_by_user, traffic_by_user
FROM dated LEFT JOIN rolled USING (user_id, event_date)
