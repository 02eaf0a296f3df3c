SELECT
    feature, (floor(value / width) * width)::BIGINT AS feature_bin, (floor(arr_delay / 10) * 10)::BIGINT AS delay_bin,
    count(*) AS flight_count
FROM (
    SELECT
        unnest(['distance', 'crs_elapsed_time', 'dep_delay']) AS feature,
        unnest([distance, crs_elapsed_time, dep_delay]) AS value, unnest([100, 15, 10]) AS width, arr_delay
    FROM ${_flights}
)
WHERE value IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY ALL
