"""Jobs that compute point-in-time features, and their SQL definitions."""
