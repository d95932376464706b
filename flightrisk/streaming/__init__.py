"""Structured Streaming jobs: continuous ingest, the latest-score table,
the incrementally merged clean table and monthly carrier rates."""
