"""Column expressions: time arithmetic, calendar features, text fields and error metrics."""
