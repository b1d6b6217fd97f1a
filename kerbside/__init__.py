"""Batch, streaming and machine-learning analytics for ride-hailing event logs, on Apache Spark."""

__version__ = "0.1.0"
