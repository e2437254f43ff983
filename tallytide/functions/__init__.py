"""Column expressions for timestamps, exact arithmetic, name normalisation and JSON responses."""
