"""Forecast how many bids each lot in a vehicle auction will receive, using Apache Spark."""

__version__ = "0.1.0"
