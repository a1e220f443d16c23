"""PySpark pipelines and analytics for taxi trip data, built on bronze, silver and gold tables."""

__version__ = "0.2.0"
