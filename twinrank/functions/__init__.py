"""Column expressions and their executor-side helpers."""
