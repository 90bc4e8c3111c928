"""Column expressions: parsing, time arithmetic and agronomic formulas."""
