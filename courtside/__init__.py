"""Courtside: load, validate and analyse basketball league data with Apache Spark."""

__version__ = "0.1.0"
