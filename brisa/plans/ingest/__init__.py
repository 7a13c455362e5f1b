"""Ingestion jobs that fetch, archive, validate and flatten polls and records."""
