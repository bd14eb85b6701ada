"""Structured Streaming jobs: continuous ingest and live reports."""
