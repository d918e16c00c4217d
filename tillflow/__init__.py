"""Spark jobs for real-time and historical e-commerce analytics."""

__version__ = "0.1.0"
