"""Readers and writers for input tables, landed extracts, the warehouse, CSV and JSON."""
