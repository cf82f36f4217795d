"""Batch question answering.

Each distinct query is evaluated once using joins against the catalogue, and its result is then
joined back to all matching questions.
"""
