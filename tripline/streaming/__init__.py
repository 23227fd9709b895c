"""Structured Streaming jobs: continuous ingest and incremental daily aggregates."""
