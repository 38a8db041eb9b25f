"""Structured Streaming jobs: continuous ingest, corrections and running aggregates."""
