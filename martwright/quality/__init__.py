"""Data quality checks. Parquet does not enforce constraints, so these detect violations."""
