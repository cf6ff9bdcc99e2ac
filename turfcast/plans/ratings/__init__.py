"""Jobs that estimate ability ratings, and their SQL definitions."""
