"""Generic DataFrame transforms with no flight-specific logic: all input columns are passed as parameters."""
