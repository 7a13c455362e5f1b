"""Jobs that write to the station and measurement tables."""
