"""Martwright builds validated star schemas from dirty sales feeds on Apache Spark."""

__version__ = "0.2.0"
