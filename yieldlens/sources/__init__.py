"""Readers for the stored tables and for landed poll files."""
