SELECT w.*, federal_holiday
FROM ${flight_weather_features} AS w JOIN ${flight_holiday_features} USING (flight_id)
