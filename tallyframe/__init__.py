"""Factor statistics, spend reporting and table management on PySpark."""

__version__ = "0.1.0"
