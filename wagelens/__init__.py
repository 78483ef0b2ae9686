"""Spark jobs that load, clean and analyse public work-visa wage filings."""

__version__ = "0.1.0"
