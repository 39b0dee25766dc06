"""Column expressions for percentages, display names and p-values."""
