"""Walk-forward validation jobs and their SQL definitions."""
