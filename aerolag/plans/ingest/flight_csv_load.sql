SELECT * EXCLUDE (line_text, status) FROM ${_parsed_flight_lines} WHERE status = 'good'
