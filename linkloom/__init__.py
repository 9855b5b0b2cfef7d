"""Link analysis of web crawls on Apache Spark."""

__version__ = "0.1.0"
