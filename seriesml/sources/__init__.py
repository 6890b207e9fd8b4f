"""Readers for tables, CSV exports and JSON requests, and the report writer."""
