"""Output sinks: Parquet tables with idempotent writes, and external connectors."""
