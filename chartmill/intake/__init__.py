"""Ingestion jobs and reports for site deliveries: XLSX workbooks and unpacked sheets."""
