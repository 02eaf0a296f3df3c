SELECT fl_date, city_name, response_id, wspd, visibility, conditions FROM ${_latest_readings}
