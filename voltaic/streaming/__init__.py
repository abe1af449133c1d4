"""Structured Streaming versions of the ingest, classification and monitoring jobs."""
