"""Data sources and sinks: input directories, stored tables, databases and the web API."""
