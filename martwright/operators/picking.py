"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number

SortOrder = Sequence[str | Column]


def sort_keys(order_by: SortOrder) -> list[Column]:
    """Build sort expressions. Plain column names sort ascending with nulls last."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    Spark applies the limit within each task before the shuffle (``WindowGroupLimit``), so a
    hot key shuffles at most ``limit`` rows per task. ``order_by`` should break all ties between
    distinct rows, or the result is nondeterministic.
    """
    window = Window.partitionBy(*keys).orderBy(*sort_keys(order_by))
    return df.withColumn(rank_column, row_number().over(window)).filter(
        f"{rank_column} <= {limit}"
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")
