"""End-to-end jobs: ingest, Bronze to Silver, Silver to Gold, backfills."""
