"""A resumable Spark-based scraper that turns link lists into tables of places."""

__version__ = "0.1.0"
