"""Column expressions of the box-score data model."""
