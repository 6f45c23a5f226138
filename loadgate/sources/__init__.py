"""Readers for stored tables, delivered files, report archives and CI responses."""
