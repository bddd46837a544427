"""Reports on data-quality issues in the extracts and their causes."""
