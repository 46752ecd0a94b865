"""Spark ETL and analytics for municipal budget reports and school indicators."""

__version__ = "0.1.0"
