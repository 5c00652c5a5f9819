"""A star-schema warehouse for road traffic counts and weather reports, built on PySpark."""

__version__ = "0.1.0"
