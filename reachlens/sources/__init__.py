"""Readers of the exported tables, delivered CSV files and the published catalog."""
