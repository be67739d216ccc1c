"""Clickstream and ad-click analytics for e-commerce, built on PySpark."""

__version__ = "0.1.0"
