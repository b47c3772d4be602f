"""Structured Streaming jobs. Each ``start_*`` function returns running queries."""
