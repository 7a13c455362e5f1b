"""Data quality audits of the source, the stored tables and the sensors."""
