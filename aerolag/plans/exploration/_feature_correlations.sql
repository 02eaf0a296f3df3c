-- All ordered pairs of the boosted features and the filled delay.
WITH source AS (
    SELECT f.* REPLACE (coalesce(arr_delay, arr_delay_fill) AS arr_delay)
    FROM ${boosted_feature_table} AS f, ${_fill_values}
), names AS (
    SELECT column_name AS name FROM (DESCRIBE SELECT * EXCLUDE (flight_id) FROM source)
), cells AS (
    UNPIVOT (SELECT flight_id, COLUMNS(* EXCLUDE (flight_id))::DOUBLE FROM source) ON COLUMNS(* EXCLUDE (flight_id))
), found AS (
    SELECT
        x.name AS column_a, y.name AS column_b, count(*) AS pair_count,
        CASE
            WHEN stddev_pop(x.value) > 1e-12 * abs(avg(x.value)) AND stddev_pop(y.value) > 1e-12 * abs(avg(y.value))
            THEN corr(x.value, y.value)
        END AS correlation
    FROM cells AS x JOIN cells AS y USING (flight_id)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names AS a, names AS b)
LEFT JOIN found USING (column_a, column_b)
