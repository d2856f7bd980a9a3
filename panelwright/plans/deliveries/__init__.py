"""Jobs that ingest delivered archives into tables and reconcile the loaded data."""
