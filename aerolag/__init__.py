"""Flight-delay features, models and week-ahead forecasts on Apache Spark."""

__version__ = "0.1.0"
