"""Batch jobs that publish reports or keep stored tables up to date."""
