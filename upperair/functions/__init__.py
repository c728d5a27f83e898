"""Column expressions shared by the operators: UTC time parts, bands, text fields."""
