"""Structured Streaming jobs: ticket ingest with quarantine, and the incremental purchase-count table."""
