SELECT
    run_name,
    count(*) FILTER (late AND late_probability > 0.5) AS tp,
    count(*) FILTER (NOT late AND late_probability > 0.5) AS fp,
    count(*) FILTER (late AND late_probability <= 0.5) AS fn,
    count(*) FILTER (NOT late AND late_probability <= 0.5) AS tn,
    (tp + tn) / count(*) AS accuracy,
    tp / greatest(tp + fp, 1) AS late_precision,
    tp / greatest(tp + fn, 1) AS late_recall
FROM ${_scored_classes}
GROUP BY run_name
