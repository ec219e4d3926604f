"""Spark jobs for a tweet feed and a daily price feed: ingest, count, load, repair and report."""

__version__ = "0.1.0"
