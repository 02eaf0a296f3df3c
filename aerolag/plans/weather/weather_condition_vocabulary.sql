SELECT
    label, count(*) AS row_count, count(*) FILTER (conditions = label) AS alone_count,
    label IN ('Clear', 'Overcast', 'Partially cloudy', 'Rain', 'Snow') AS known
FROM (SELECT conditions, unnest(list_distinct(string_split(conditions, ', '))) AS label FROM weather)
WHERE label <> ''
GROUP BY label
