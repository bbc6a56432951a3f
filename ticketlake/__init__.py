"""Spark pipelines that process ticketing feeds from the broker through the landing, bronze, silver and gold layers."""

__version__ = "0.1.0"
