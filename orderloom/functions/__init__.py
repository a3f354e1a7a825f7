"""Column expressions for numbers, wall-clock times and text."""
