WITH causes AS (
    SELECT
        mkt_carrier, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
        unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS delay
    FROM ${_flights}
    WHERE mkt_carrier IS NOT NULL
), totals AS (
    SELECT
        mkt_carrier, cause, count(*) FILTER (delay > 0) AS flight_count,
        coalesce(sum(delay) FILTER (delay > 0), 0) AS "minutes"
    FROM causes
    GROUP BY ALL
)
SELECT *, "minutes" / nullif(sum("minutes") OVER (PARTITION BY mkt_carrier), 0) AS minutes_share
FROM totals
