"""Spark jobs for a marketplace seller's back-office operations."""

__version__ = "0.1.0"
