"""Readers for the landed tables and the raw landing formats."""
