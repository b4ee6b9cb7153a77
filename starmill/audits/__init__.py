"""Warehouse audits: row counts, rejected and dropped records, and constraint checks."""
