"""Lazy transformations from raw extracts to the star schema: cleaning, validation and modeling."""
