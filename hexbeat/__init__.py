"""Spatio-temporal incident analytics on PySpark: zone maps, charts, change detection and multilingual exports."""

__version__ = "0.1.0"
