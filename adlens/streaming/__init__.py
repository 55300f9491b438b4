"""Structured Streaming jobs: export ingestion, plan scoring and a live channel table."""
