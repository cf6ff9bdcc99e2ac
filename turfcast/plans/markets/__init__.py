"""Jobs that analyse prices, scores and margins, and their SQL definitions."""
