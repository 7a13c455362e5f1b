"""Spatial analysis jobs based on station locations."""
