"""Batch and streaming web access-log analytics for Apache Spark."""

from hitloom.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
