"""Column expressions: addresses, numbers and text."""
