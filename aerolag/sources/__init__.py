"""Readers and writers for input tables, CSV, JDBC, the weather service and job output folders."""
