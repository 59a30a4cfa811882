"""Tillstar: clean retail sales feeds, maintain a star-schema warehouse and build reports with PySpark."""

__version__ = "0.1.0"
