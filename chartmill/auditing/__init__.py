"""Load and analyse text audit logs from past runs."""
