"""Ingestion, live monitoring and late data."""
