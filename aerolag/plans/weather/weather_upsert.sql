WITH fetched AS ${_latest_readings}, stored AS (
    SELECT
        fl_date, city_name, avg(wspd) AS wspd, avg(visibility) AS visibility,
        max(nullif(conditions, '')) AS conditions
    FROM ${_weather}
    WHERE fl_date IS NOT NULL AND city_name IS NOT NULL
    GROUP BY fl_date, city_name
)
SELECT *, 'kept' AS action, NULL::BIGINT AS response_id FROM stored ANTI JOIN fetched USING (fl_date, city_name)
UNION ALL
SELECT fl_date, city_name, wspd, visibility, conditions, 'updated', response_id
FROM fetched SEMI JOIN stored USING (fl_date, city_name)
UNION ALL
SELECT fl_date, city_name, wspd, visibility, conditions, 'inserted', response_id
FROM fetched ANTI JOIN stored USING (fl_date, city_name)
