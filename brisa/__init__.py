"""Brisa: Spark jobs that load, validate, report on and model air-quality measurements."""

__version__ = "0.1.0"
