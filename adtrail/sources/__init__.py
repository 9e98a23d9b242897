"""Readers over landed API responses and stored tables."""
