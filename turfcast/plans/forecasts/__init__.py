"""Jobs that evaluate external forecasts, and their SQL definitions."""
