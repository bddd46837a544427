"""Patient identity resolution and disclosure risk analysis for the curated tables."""
