"""Column expressions for timezone-naive arithmetic, seeded random values and exact percentiles."""
