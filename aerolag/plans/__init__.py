"""Built-in jobs.

A job is a function of ``(spark, data_dir)`` that reads the input tables and returns a DataFrame. Its other parameters
are keyword arguments with defaults. Jobs that write output take ``output_dir`` (see `aerolag.sources.output`).
A ``.sql`` file next to a job holds the equivalent DuckDB query, and the tests compare their results.
"""
