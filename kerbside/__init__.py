"""Kerbside: ingestion, validation and reporting for taxi and ride-hail trip records with Spark."""

__version__ = "0.1.0"
