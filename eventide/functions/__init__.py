"""Column expressions used by the operators: parsing, time arithmetic and report text."""
