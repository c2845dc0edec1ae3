"""Structured Streaming jobs: recurring word counts, order windows, item streams and mention ingestion."""
