"""Column expressions shared by the operators: time, bands, formulas."""
