"""Synthetic test data and slow but simple reference implementations for validating the Spark jobs."""
