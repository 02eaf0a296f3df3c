WITH scoped AS (
    SELECT unnest(['all', 'carrier']) AS scope, unnest(['*', mkt_carrier]) AS mkt_carrier, arr_delay
    FROM ${_flights}
    WHERE arr_delay IS NOT NULL
), centred AS (
    SELECT *, arr_delay - avg(arr_delay) OVER (PARTITION BY scope, mkt_carrier) AS deviation
    FROM scoped
    WHERE mkt_carrier IS NOT NULL
), moments AS (
    SELECT
        scope, mkt_carrier, count(*) AS value_count,
        if(min(arr_delay) < max(arr_delay), avg(deviation ^ 2), NULL) AS m2,
        avg(deviation ^ 3) AS m3, avg(deviation ^ 4) AS m4
    FROM centred
    GROUP BY scope, mkt_carrier
)
SELECT
    scope, mkt_carrier, value_count, m3 / m2 ^ 1.5 AS skewness, m4 / m2 ^ 2 - 3 AS excess_kurtosis,
    value_count / 6 * (skewness ^ 2 + excess_kurtosis ^ 2 / 4) AS jarque_bera, jarque_bera <= 5.991465 AS is_normal
FROM moments
