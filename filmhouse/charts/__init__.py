"""Compute data for charts and text answers from arbitrary query results of any size."""
