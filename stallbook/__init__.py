"""Stallbook: a marketplace sales warehouse on Spark, from CSV feeds to dashboard reports."""

__version__ = "0.1.0"
