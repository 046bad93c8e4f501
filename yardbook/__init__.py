"""Golf tournament analytics on Apache Spark: cleaning, ranking, auditing and publishing."""

__version__ = "0.1.0"
