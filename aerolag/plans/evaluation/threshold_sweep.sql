SELECT
    run_name, step::INT AS step, threshold,
    count(*) FILTER (late_probability > threshold) AS predicted_late,
    avg((late = (late_probability > threshold))::INT) AS accuracy,
    coalesce(avg((late_probability > threshold)::INT) FILTER (late), 0) AS late_recall
FROM ${_scored_classes}, (SELECT step, step / 20 AS threshold FROM generate_series(1, 19) AS steps(step))
GROUP BY ALL
