"""Market-data jobs on Spark: ticks, bars, a star-schema warehouse, news and forecasts."""

__version__ = "0.1.0"
