"""Jobs that profile and audit a results table, and their SQL definitions."""
