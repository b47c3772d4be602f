"""Log data sources: dataset tables, log files and topics."""
