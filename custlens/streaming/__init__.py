"""Structured Streaming versions of the ingest, summary, RFM and scoring jobs."""
