WITH ordered AS ${flights_sorted_by_date}, sides AS (
    SELECT 'head' AS side, * FROM ordered WHERE sort_position <= 5
    UNION ALL
    SELECT 'tail', * FROM ordered WHERE sort_position > (SELECT count(*) - 3 FROM flights)
)
SELECT
    side, (row_number() OVER (PARTITION BY side ORDER BY sort_position))::INT AS place, * EXCLUDE (side, sort_position)
FROM sides
