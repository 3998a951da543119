"""A medallion (bronze, silver, gold) data lake for monthly trip-record files, built on PySpark."""

__version__ = "0.1.0"
