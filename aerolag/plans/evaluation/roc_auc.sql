-- The Mann-Whitney form: the late rows' rank sum, with equal probabilities sharing their mean rank.
SELECT
    run_name, count(*) FILTER (late) AS late_count, count(*) FILTER (NOT late) AS on_time_count,
    (sum(mean_rank) FILTER (late) - late_count * (late_count + 1) / 2) / nullif(late_count * on_time_count, 0) AS auc
FROM (
    SELECT
        run_name, late,
        rank() OVER (PARTITION BY run_name ORDER BY late_probability)
            + (count(*) OVER (PARTITION BY run_name, late_probability) - 1) / 2 AS mean_rank
    FROM ${_scored_classes}
)
GROUP BY run_name
