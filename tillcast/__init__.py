"""Profile, clean and forecast the daily sales of a retail chain on Apache Spark."""

__version__ = "0.2.1"
