"""Column expressions shared by roadflow operators and streaming jobs."""
