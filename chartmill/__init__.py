"""Turn messy medical-record extracts into a validated, pseudonymised star schema on Spark."""

__version__ = "0.1.0"
