"""Jobs that fetch, read and store weather data."""
