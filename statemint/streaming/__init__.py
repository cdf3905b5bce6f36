"""Structured Streaming jobs: ingest, landing catalog, and continuously maintained reports."""
