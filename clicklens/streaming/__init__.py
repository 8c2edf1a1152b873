"""Structured Streaming jobs: feed ingest with per-file upserts, hourly and per-ip monitors."""
