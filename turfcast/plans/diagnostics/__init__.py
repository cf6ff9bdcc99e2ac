"""Feature diagnostics jobs and their SQL definitions."""
