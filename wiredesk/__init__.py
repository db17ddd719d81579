"""News feed ingestion, change detection and delivery planning on Apache Spark."""

__version__ = "0.1.0"
