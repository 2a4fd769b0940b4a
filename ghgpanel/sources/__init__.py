"""Readers for the landing tables, raw CSV files and feed responses."""
