"""Log ingestion from the feeds into the events table, plus table maintenance and data quality checks."""
