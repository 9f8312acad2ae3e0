"""Advertising campaign analytics and governed data sharing, implemented as Spark jobs."""

__version__ = "0.1.0"
