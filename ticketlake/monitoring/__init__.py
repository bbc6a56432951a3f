"""Kafka and ingestion monitoring: lag, offset gaps, partition skew, latency and outages."""
