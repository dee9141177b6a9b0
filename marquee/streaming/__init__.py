"""Structured Streaming jobs: landed-file ingest and lookup answering."""
