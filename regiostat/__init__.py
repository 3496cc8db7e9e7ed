"""regiostat: a PySpark library for a dimensional warehouse of regional statistics."""

__version__ = "0.1.0"
