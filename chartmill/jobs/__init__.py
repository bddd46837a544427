"""Batch jobs that write the star schema, its quarantine tables and its encrypted copy."""
