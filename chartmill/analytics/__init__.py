"""Operational and clinical reports over the star schema."""
