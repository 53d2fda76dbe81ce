"""Column expressions for unit conversion, field validation, risk rules, hashing and encryption."""
