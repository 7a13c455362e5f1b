"""Summaries and time series that feed the dashboard."""
