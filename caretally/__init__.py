"""Staffing, pay and billing analytics for medical groups, built on PySpark."""

__version__ = "0.1.0"
