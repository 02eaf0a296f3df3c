SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (status = 'skipped') AS skipped_count,
    count(*) FILTER (status = 'good') AS good_count,
    count(*) FILTER (status = 'bad') AS bad_count,
    good_count - count(DISTINCT line_text) FILTER (status = 'good') AS repeated_count,
    min(fl_date) FILTER (status = 'good') AS first_date,
    max(fl_date) FILTER (status = 'good') AS last_date
FROM ${_parsed_flight_lines}
GROUP BY file_name
