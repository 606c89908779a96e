"""Structured Streaming jobs: drop ingest and corpus change log."""
