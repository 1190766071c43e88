"""Structured Streaming jobs: landing-record ingest, the daily report and request scoring."""
