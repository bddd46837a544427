"""Writers for plain, updatable and encrypted tables and for the audit trail."""
