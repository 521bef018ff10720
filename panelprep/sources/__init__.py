"""Readers for the panel tables and for raw CSV export lines."""
