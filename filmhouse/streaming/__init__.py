"""Structured Streaming jobs for ingestion, enrichment, scoring and demand aggregation."""
