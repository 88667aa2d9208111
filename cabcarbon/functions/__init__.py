"""Column expressions for timestamp arithmetic, trip formulas, parsing and labels."""
