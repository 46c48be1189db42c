"""Scans and sinks: stored tables, raw JSON Lines, CSV and the raw feed."""
