"""Column expressions: text, keys, JSON and XML."""
