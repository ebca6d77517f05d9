"""Structured Streaming jobs: sessions, workbook ingest, live profiles, requests."""
