"""Ingest source tables into the raw layer and export marts to a reporting database."""
