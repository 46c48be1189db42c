"""Structured Streaming versions of the cleaning, rating, trend, ingest, upsert and scoring jobs."""
