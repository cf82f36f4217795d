"""Resumable enrichment that fetches one record per actor id from a person service."""
