"""Readers for extract tables, XLSX workbooks and parsed sheets."""
