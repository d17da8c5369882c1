"""Student dropout prediction for a learning app, built on Apache Spark."""

__version__ = "0.1.0"
