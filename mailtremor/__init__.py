"""Keyword trends, sentiment and correspondence networks for large email archives, built on Apache Spark."""

__version__ = "0.1.0"
