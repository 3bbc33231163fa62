"""Gross-margin analytics for a distributor's sales lines, built on PySpark."""

__version__ = "0.1.0"
