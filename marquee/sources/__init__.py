"""Readers and writers: landing tables, CSV files, the stored movie table."""
