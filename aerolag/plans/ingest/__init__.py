"""Jobs that extract, load and stage flight data and CSV files."""
