"""Ingest movies, credits and person records into the catalogue.

Loads are insert-only: an existing row takes precedence, followed by the first incoming row. This makes
them idempotent, so a rerun, whether after a failure or by mistake, adds no duplicates.
"""
