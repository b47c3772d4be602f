"""Iterative algorithms and machine learning models for log records."""
