"""Text normalization and row hashing for comparisons."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, trim


def normalize_text(col_name: str) -> Column:
    """Trim spaces and convert the column to Unicode lowercase."""
    return lower(trim(col_name))


def row_digest(col_names: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 digest of the string columns, to avoid shuffling wide rows.

    The columns are JSON-encoded first to preserve field boundaries and distinguish null from empty.
    """
    return expr(f"unhex(sha2(to_json(array({', '.join(col_names)})), 256))")
