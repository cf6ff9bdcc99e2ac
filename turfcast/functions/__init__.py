"""Column expressions: rounding, odds and scoring rules."""
