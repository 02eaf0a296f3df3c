SELECT
    run_name, step::INT AS step, count(*) AS row_count, avg(late_probability) AS mean_probability,
    avg(late::INT) AS late_share, avg(pow(late_probability - late::INT, 2)) AS brier
FROM ${_scored_classes}
JOIN generate_series(1, 10) AS steps(step)
    ON (step = 1 OR late_probability > (step - 1) / 10) AND (step = 10 OR late_probability <= step / 10)
GROUP BY ALL
