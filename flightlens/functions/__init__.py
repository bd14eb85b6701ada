"""Column expressions: distances and fences, calendar parts, text cleanup."""
