"""Column expressions: parsing, rounding and calendar attributes."""
