"""Structured Streaming jobs: staged appends, running aggregates, alerts,
deduplication and exactly-once file ingestion."""
