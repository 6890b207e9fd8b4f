"""Column expressions, and the small NumPy routines that run inside tasks."""
