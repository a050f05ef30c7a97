"""Structured Streaming jobs: continuous ingest, continuous mart refresh and live counts."""
