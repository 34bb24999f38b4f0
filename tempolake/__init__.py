"""Incremental bronze, silver and gold analytics for a music-listening star schema, on Spark."""

__version__ = "0.1.0"
