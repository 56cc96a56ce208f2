"""Placebook builds and maintains a multilingual city gazetteer on Apache Spark."""

__version__ = "0.1.0"
