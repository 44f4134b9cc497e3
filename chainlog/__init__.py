"""Ingest, validate, decode and analyse Ethereum-style event logs on Spark."""

__version__ = "0.1.0"
