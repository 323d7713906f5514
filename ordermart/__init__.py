"""Order analytics for a marketplace on Apache Spark, from the order topic to reports."""

__version__ = "0.1.0"
