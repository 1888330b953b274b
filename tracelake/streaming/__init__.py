"""Structured Streaming jobs: ingest, replay and Bronze-driven refreshes."""
