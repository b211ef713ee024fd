"""A card-transaction warehouse and fraud mart on Apache Spark."""

__version__ = "0.1.0"
