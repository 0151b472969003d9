"""Distributed prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

from martwright.sources.scratch import materialize

BUCKET_COLUMNS = ("lane", "sublane")


def hash_bucket_columns(row_hash: Column, num_buckets: int = 128) -> dict[str, Column]:
    """Derive bucket columns from a hash, using two levels so that each has few subtotals."""
    return {
        name: pmod(shiftright(row_hash, 32 * level), lit(num_buckets))
        for level, name in enumerate(BUCKET_COLUMNS)
    }


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    group_cols: Sequence[str],
    bucket_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value_col`` within each group.

    Rows are grouped by ``group_cols`` and ordered by ``bucket_cols``, then ``order_by``. Group and
    bucket columns must not be null. Each task sorts one bucket at a time, and bucket totals are
    summed recursively one level up, so no task ever holds a whole group.
    ``df`` is scanned twice.
    """
    keys = [*group_cols, *bucket_cols]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_prefix_sum = F.sum(value_col).over(running_window) - col(value_col)
    if not bucket_cols:
        return df.withColumn(output_col, local_prefix_sum)
    totals_df = materialize(df.groupBy(*keys).agg(F.sum(value_col).alias(value_col)))
    offsets_df = with_prefix_sum(
        totals_df, value_col, output_col, group_cols, bucket_cols[:-1], bucket_cols[-1:]
    )
    return df.join(offsets_df.drop(value_col), keys).withColumn(
        output_col, col(output_col) + local_prefix_sum
    )
