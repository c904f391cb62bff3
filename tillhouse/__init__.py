"""Tillhouse: a retail data warehouse built on Spark."""

__version__ = "0.1.0"
