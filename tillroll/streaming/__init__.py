"""Structured Streaming jobs: ingest, deduplication, lateness and live aggregates."""
