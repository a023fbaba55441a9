"""Column expressions for the per-listing rules, built from Spark SQL functions only."""
