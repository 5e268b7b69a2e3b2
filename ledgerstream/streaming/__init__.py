"""Structured Streaming jobs: ingestion with replay-safe writes and
streaming summaries."""
