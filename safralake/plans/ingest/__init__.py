"""Jobs that ingest raw data directories into tables."""
