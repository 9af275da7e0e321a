"""Load, validate and analyse web server logs with PySpark, in batch and streaming modes."""

__version__ = "0.1.0"
