"""Column expressions and small driver-side numeric helpers."""
