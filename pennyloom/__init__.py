"""Load, model and query personal-finance ledgers with PySpark."""

__version__ = "0.1.0"
