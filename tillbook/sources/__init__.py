"""Readers for order tables and downloaded order pages."""
