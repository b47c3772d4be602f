"""Batch jobs that populate and maintain the stores."""
