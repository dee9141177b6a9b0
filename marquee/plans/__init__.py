"""Whole jobs composed from operators, and the named query entry points."""
