"""Jobs that ingest and export results, and their SQL definitions."""
