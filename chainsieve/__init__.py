"""Fraud analytics for blockchain transactions, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
